"""Jobs that derive the model input (feature) table from the clean customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import features as fx
from churnflow.plans.customers import CLEAN_WITH_ORDER_SQL, clean_with_order
from churnflow.schema import (
    BALANCE_BANDS,
    CATEGORY_LEVELS,
    FEATURE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    KEY,
    LABEL,
    QUANTILE_BINS,
    RECORD_ORDER,
)
from churnflow.session import checkpointed
from churnflow.sources.tables import Workspace

BIN_SPECS = [(src, k) for src, _, k in QUANTILE_BINS]
BIN_OUTPUTS = {src: out for src, out, _ in QUANTILE_BINS}


def fit_feature_spec(clean: DataFrame, approximate: bool = False) -> fx.FeatureSpec:
    """Fit bin edges on ``clean`` and take the canonical category levels."""
    edges = (fx.fit_approx_quantile_edges if approximate else fx.fit_quantile_edges)(clean, BIN_SPECS)
    return fx.FeatureSpec(
        edges=edges,
        bin_columns=dict(BIN_OUTPUTS),
        levels={c: list(v) for c, v in CATEGORY_LEVELS.items()},
        balance_bands=BALANCE_BANDS,
    )


def with_balance_bands(clean: DataFrame, bands: int = BALANCE_BANDS) -> DataFrame:
    """Add ``rank`` (by Balance, ties in landing order) and ``NewBalanceScore``."""
    ranked = fx.rank_first(clean, "Balance", RECORD_ORDER + KEY, size="_n")
    return ranked.withColumn("NewBalanceScore", fx.rank_band(F.col("rank"), F.col("_n"), bands)).drop("_n")


def feature_rows(clean: DataFrame, spec: fx.FeatureSpec) -> DataFrame:
    """One projection: tenure ratio, fitted bins and indicators (needs NewBalanceScore)."""
    derived = {"NewTenure": fx.ratio("Tenure", "Age")}
    derived.update({out: fx.right_closed_bin(src, spec.edges[src]) for src, out in spec.bin_columns.items()})
    derived.update(fx.one_hot_columns(spec.levels))
    return clean.withColumns(derived).select(*FEATURE_TABLE_COLUMNS)


def build_features(
    spark: SparkSession, data_dir: str, clean: DataFrame | None = None
) -> tuple[DataFrame, fx.FeatureSpec]:
    """The feature table (lazy over checkpointed inputs) and its fitted spec.

    ``clean`` (clean customers with their record order) defaults to the clean
    customers of the landed records in ``data_dir``. Raises before anything is
    written if the quantile bins cannot be fitted.
    """
    clean = checkpointed(clean if clean is not None else clean_with_order(spark, data_dir))
    spec = fit_feature_spec(clean)
    banded = with_balance_bands(clean, spec.balance_bands)
    return feature_rows(banded, spec), spec


def store_feature_table(ws: Workspace, spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table (replacing it) and its fitted spec; return the stored rows."""
    rows, spec = build_features(spark, data_dir)
    stored = ws.replace("feature_table", rows)
    spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").json(
        ws.table_path("feature_spec")
    )
    return stored


def load_feature_spec(ws: Workspace) -> fx.FeatureSpec:
    row = ws.spark.read.json(ws.table_path("feature_spec")).first()
    return fx.FeatureSpec.from_json(row["spec"])


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the model input table: clean customers plus tenure ratio,
    equal-frequency bins, balance rank bands and one indicator per country and gender."""
    ws = Workspace.for_sources(spark, data_dir)
    return store_feature_table(ws, spark, data_dir)


def ratio_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure relative to age for every clean customer (NULL when age is 0)."""
    return clean_with_order(spark, data_dir).select(*KEY, fx.ratio("Tenure", "Age").alias("NewTenure"))


def quantile_bins(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Equal-frequency bins of credit score (6), age (8) and salary (10), right-closed."""
    clean = checkpointed(clean_with_order(spark, data_dir))
    spec = fit_feature_spec(clean, approximate=approximate)
    return fx.apply_bins(clean, spec).select(*KEY, *[out for _, out, _ in QUANTILE_BINS])


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`quantile_bins`, with edges from bounded-memory quantile sketches."""
    return quantile_bins(spark, data_dir, approximate=True)


def rank_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clean customers by balance; tied balances ranked in landing order."""
    keys = clean_with_order(spark, data_dir).select(*RECORD_ORDER, *KEY, "Balance")
    ranked = fx.rank_first(keys, "Balance", RECORD_ORDER + KEY)
    return ranked.select(*KEY, "Balance", F.col("rank").cast("bigint"))


def rank_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-size balance bands over the balance rank (equal balances may differ)."""
    banded = with_balance_bands(clean_with_order(spark, data_dir).select(*RECORD_ORDER, *KEY, "Balance"))
    return banded.select(*KEY, "Balance", F.col("rank").cast("bigint"), "NewBalanceScore")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One true/false indicator per country and gender level."""
    clean = clean_with_order(spark, data_dir)
    cols = fx.one_hot_columns({c: list(v) for c, v in CATEGORY_LEVELS.items()})
    return clean.select(*KEY, *[e.alias(n) for n, e in cols.items()])


def feature_array(df: DataFrame, columns: list[str] = FEATURE_COLUMNS):
    """The feature columns as one array<double>; true is 1.0, NULL stays NULL."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature array and the label per row of the feature table."""
    rows, _ = build_features(spark, data_dir)
    return rows.select(*KEY, feature_array(rows).alias("features"), F.col(LABEL).alias("label"))


# Oracle SQL (DuckDB dialect).
_EDGES = ", ".join(
    f"quantile_cont({src}, [{', '.join(f'{i}/{k}' for i in range(1, k))}]) AS e_{src}" for src, _, k in QUANTILE_BINS
)
_BINS = ",\n       ".join(
    f"CAST(1 + list_sum(list_transform(e_{src}, lambda e: CASE WHEN {src} > e THEN 1 ELSE 0 END)) AS INTEGER) AS {out}"
    for src, out, _ in QUANTILE_BINS
)

RANK_FIRST_SQL = f"""
WITH clean AS ({CLEAN_WITH_ORDER_SQL})
SELECT RowNumber, CustomerId, Balance,
       CAST(row_number() OVER (ORDER BY Balance, landed_at, source_file, line_no, RowNumber, CustomerId) AS BIGINT) AS rank
FROM clean"""

RANK_QUANTILE_BINS_SQL = f"""
WITH r AS ({RANK_FIRST_SQL}), n AS (SELECT count(*) AS n FROM r)
SELECT RowNumber, CustomerId, Balance, rank,
       CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (((rank - 1) * 5 + n - 2) // (n - 1))) END AS INTEGER) AS NewBalanceScore
FROM r, n"""

QUANTILE_BINS_SQL = f"""
WITH clean AS ({CLEAN_WITH_ORDER_SQL}), e AS (SELECT {_EDGES} FROM clean)
SELECT RowNumber, CustomerId,
       {_BINS}
FROM clean, e"""

RATIO_FEATURE_SQL = f"""
WITH clean AS ({CLEAN_WITH_ORDER_SQL})
SELECT RowNumber, CustomerId, CAST(Tenure AS DOUBLE) / NULLIF(Age, 0) AS NewTenure FROM clean"""

ONE_HOT_SQL = f"""
WITH clean AS ({CLEAN_WITH_ORDER_SQL})
SELECT RowNumber, CustomerId,
       coalesce(Geography = 'France', false) AS Geography_France,
       coalesce(Geography = 'Germany', false) AS Geography_Germany,
       coalesce(Geography = 'Spain', false) AS Geography_Spain,
       coalesce(Gender = 'Female', false) AS Gender_Female,
       coalesce(Gender = 'Male', false) AS Gender_Male
FROM clean"""

FEATURE_TABLE_SQL = f"""
WITH clean AS ({CLEAN_WITH_ORDER_SQL}),
e AS (SELECT {_EDGES} FROM clean),
r AS (SELECT *, row_number() OVER (ORDER BY Balance, landed_at, source_file, line_no, RowNumber, CustomerId) AS rank
      FROM clean),
n AS (SELECT count(*) AS n FROM clean)
SELECT RowNumber, CustomerId, CreditScore, Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember,
       EstimatedSalary, Exited,
       CAST(Tenure AS DOUBLE) / NULLIF(Age, 0) AS NewTenure,
       {_BINS.replace("AS NewEstSalaryScore", "AS NewEstSalaryScore_")},
       CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (((rank - 1) * 5 + n - 2) // (n - 1))) END AS INTEGER) AS NewBalanceScore,
       coalesce(Geography = 'France', false) AS Geography_France,
       coalesce(Geography = 'Germany', false) AS Geography_Germany,
       coalesce(Geography = 'Spain', false) AS Geography_Spain,
       coalesce(Gender = 'Female', false) AS Gender_Female,
       coalesce(Gender = 'Male', false) AS Gender_Male
FROM r, e, n"""

BUILD_FEATURE_TABLE_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT RowNumber, CustomerId, CreditScore, Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember,
       EstimatedSalary, Exited, NewTenure, NewCreditsScore, NewAgeScore, NewBalanceScore,
       NewEstSalaryScore_ AS NewEstSalaryScore, Geography_France, Geography_Germany, Geography_Spain,
       Gender_Female, Gender_Male
FROM f"""

FEATURES_AND_LABEL_SQL = f"""
WITH f AS ({BUILD_FEATURE_TABLE_SQL})
SELECT RowNumber, CustomerId,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS)}] AS features,
       Exited AS label
FROM f"""
