"""Jobs that evaluate stored batch-scoring output against the clean customers' labels."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.operators import metrics as mx
from churnflow.plans.customers import CLEAN_CUSTOMERS_SQL, clean_table
from churnflow.schema import KEY, LABEL
from churnflow.session import materialize
from churnflow.sources.tables import Workspace, read_source

VERSION = ["model_name", "model_version"]
SCORE_COLUMNS = ["score_run", "model_name", "model_version", "RowNumber", "CustomerId", "score", "predictions", "scored_at"]


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "model_scores", SCORE_COLUMNS)


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered models, one row per (model_name, model_version)."""
    reg = read_source(spark, data_dir, "model_registry")
    return reg.dropDuplicates(VERSION)


def current_registry(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """The source registry with the versions that this workspace has added or changed."""
    registry = model_registry(spark, data_dir)
    if not ws.has_table("model_registry"):
        return registry
    own = ws.read("model_registry")
    return registry.join(own, VERSION, "left_anti").unionByName(own)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Scored rows with a score and prediction, one per (version, customer):
    the latest ``scored_at``, ties to the larger score."""
    valid = scores.filter(F.col("score").isNotNull() & F.col("predictions").isNotNull())
    return mx.latest_per_key(
        valid.select(*VERSION, *KEY, "scored_at", "score", "predictions"), VERSION, KEY, ["scored_at", "score", "predictions"]
    )


def scored_pairs(spark: SparkSession, data_dir: str, extra: list[str] = ()) -> DataFrame:
    """(version, customer, score, predicted, label) for scored clean customers.

    Both sides are keyed by customer; the join shuffles each once on the key.
    """
    clean = clean_table(spark, data_dir).select(*KEY, F.col(LABEL).alias("label"), *extra)
    latest = latest_scores(model_scores(spark, data_dir))
    return latest.join(clean, KEY, "inner").select(
        *VERSION, *KEY, "score", F.col("predictions").cast("bigint").alias("predicted"), "label", *extra
    )


def _pairs(spark, data_dir, extra=()):
    return materialize(scored_pairs(spark, data_dir, list(extra)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted class per scored model version, all four cells."""
    return mx.confusion_matrix(scored_pairs(spark, data_dir), VERSION)


def binary_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per scored model version."""
    return mx.outcome_counts(scored_pairs(spark, data_dir), VERSION)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair count and share of correct predictions per scored model version."""
    return mx.accuracy(mx.outcome_counts(scored_pairs(spark, data_dir), VERSION), VERSION)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and summary rows per model version."""
    return mx.classification_report(mx.outcome_counts(scored_pairs(spark, data_dir), VERSION), VERSION)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per model version."""
    return mx.weighted_metrics(mx.outcome_counts(scored_pairs(spark, data_dir), VERSION), VERSION)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the churn score per model version."""
    return mx.roc_auc(scored_pairs(spark, data_dir), VERSION)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from score bins, in memory bounded by the bin count."""
    return mx.approx_roc_auc(scored_pairs(spark, data_dir), VERSION)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log-likelihood of the label under the churn score per model version."""
    return mx.log_loss(scored_pairs(spark, data_dir), VERSION)


def version_metrics(pairs: DataFrame, group: list[str]) -> DataFrame:
    """rows, accuracy, weighted precision/recall/F1, AUC and log loss per group."""
    counts = mx.outcome_counts(pairs, group)
    m = mx.per_class_metrics(counts)
    base = m.select(
        *group,
        F.col("n").cast("bigint").alias("rows"),
        "accuracy",
        mx._weighted("p0", "p1").alias("precision"),
        mx._weighted("r0", "r1").alias("recall"),
        mx._weighted("f1_0", "f1_1").alias("f1"),
    )
    auc = mx.roc_auc(pairs, group).select(*group, "auc")
    ll = mx.log_loss(pairs, group)
    return base.join(auc, group, "left").join(ll, group, "left")


def compare_models(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Evaluate every scored model version, rank by AUC, and append the metrics to the runs table.

    The ranking window runs over one row per model version.
    """
    ws = ws or Workspace.for_sources(spark, data_dir)
    pairs = _pairs(spark, data_dir)
    metrics = version_metrics(pairs, VERSION)
    reg = model_registry(spark, data_dir).select(*VERSION, "params")
    ranked = metrics.join(reg, VERSION, "left").withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int")
    )
    result = materialize(
        ranked.select(*VERSION, "rows", "accuracy", "precision", "recall", "f1", "auc", "log_loss", "params", "rank")
    )
    append_runs(ws, result, ["rows", "accuracy", "precision", "recall", "f1", "auc", "log_loss"])
    return result


def append_runs(ws: Workspace, per_version: DataFrame, metric_columns: list[str], when: datetime | None = None) -> None:
    """Append one runs-table row per (version, metric) with the evaluation time and the
    version's ``params``, if ``per_version`` has them."""
    at = when or datetime.now(timezone.utc)
    long = per_version.select(
        *VERSION,
        F.lit(at).cast("timestamp").alias("evaluated_at"),
        (F.col("params") if "params" in per_version.columns else F.lit(None)).cast("map<string,string>").alias("params"),
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_columns]
            )
        ),
    )
    ws.append("runs", long)


def metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, AUC and predicted versus observed churn rate per version and country."""
    pairs = _pairs(spark, data_dir, ["Geography"])
    group = VERSION + ["Geography"]
    base = pairs.groupBy(*group).agg(
        F.count("*").cast("bigint").alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.col("predicted").cast("double")).alias("predicted_rate"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )
    auc = mx.roc_auc(pairs, group).select(*group, "auc")
    return base.join(auc, group, "left").select(*group, "rows", "accuracy", "auc", "predicted_rate", "observed_rate")


# Oracle SQL (DuckDB dialect).
SCORED_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND predictions IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY model_name, model_version, RowNumber, CustomerId
                                   ORDER BY scored_at DESC, score DESC, predictions DESC) AS rn FROM s),
clean AS ({CLEAN_CUSTOMERS_SQL})
SELECT l.model_name, l.model_version, l.RowNumber, l.CustomerId, l.score,
       CAST(l.predictions AS BIGINT) AS predicted, clean.Exited AS label, clean.Geography
FROM l JOIN clean USING (RowNumber, CustomerId) WHERE rn = 1"""

_COUNTS = f"""
WITH p AS ({SCORED_PAIRS_SQL}),
c AS (SELECT model_name, model_version,
             CAST(count(*) FILTER (WHERE label = 0 AND predicted = 0) AS BIGINT) AS tn,
             CAST(count(*) FILTER (WHERE label = 0 AND predicted = 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE label = 1 AND predicted = 0) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE label = 1 AND predicted = 1) AS BIGINT) AS tp
      FROM p GROUP BY ALL),
m AS (SELECT *, tn + fp + fn + tp AS n,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
                CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
                (tp + tn) / (tn + fp + fn + tp) AS acc FROM m)"""

CONFUSION_MATRIX_SQL = f"""{_COUNTS}
SELECT model_name, model_version, label, CAST(predicted AS BIGINT) AS predicted, CAST(n AS BIGINT) AS count FROM (
  SELECT model_name, model_version, 0 AS label, 0 AS predicted, tn AS n FROM c UNION ALL
  SELECT model_name, model_version, 0, 1, fp FROM c UNION ALL
  SELECT model_name, model_version, 1, 0, fn FROM c UNION ALL
  SELECT model_name, model_version, 1, 1, tp FROM c)"""

BINARY_OUTCOMES_SQL = f"{_COUNTS}\nSELECT model_name, model_version, tn, fp, fn, tp FROM c"

ACCURACY_SQL = f"{_COUNTS}\nSELECT model_name, model_version, CAST(n AS BIGINT) AS rows, acc AS accuracy FROM f"

CLASSIFICATION_REPORT_SQL = f"""{_COUNTS}
SELECT model_name, model_version, '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f UNION ALL
SELECT model_name, model_version, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM f UNION ALL
SELECT model_name, model_version, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f UNION ALL
SELECT model_name, model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM f UNION ALL
SELECT model_name, model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
       (f1_0 * s0 + f1_1 * s1) / n, CAST(n AS BIGINT) FROM f"""

WEIGHTED_METRICS_SQL = f"""{_COUNTS}
SELECT model_name, model_version, (p0 * s0 + p1 * s1) / n AS precision, (r0 * s0 + r1 * s1) / n AS recall,
       (f1_0 * s0 + f1_1 * s1) / n AS f1 FROM f"""

_AUC = """
sc AS (SELECT {g}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM p GROUP BY ALL),
rk AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {g} ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM sc),
auc AS (SELECT {g}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
               CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                    ELSE sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM rk GROUP BY ALL)"""

ROC_AUC_SQL = f"""WITH p AS ({SCORED_PAIRS_SQL}),{_AUC.format(g="model_name, model_version")}
SELECT model_name, model_version, positives, negatives, auc FROM auc"""

LOG_LOSS_SQL = f"""WITH p AS ({SCORED_PAIRS_SQL})
SELECT model_name, model_version,
       avg(CASE WHEN label = 1 THEN -ln(least(greatest(score, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM p GROUP BY ALL"""

COMPARE_MODELS_SQL = f"""{_COUNTS},
p2 AS (SELECT * FROM p),{_AUC.format(g="model_name, model_version").replace("FROM p GROUP", "FROM p2 GROUP")},
ll AS (SELECT model_name, model_version,
              avg(CASE WHEN label = 1 THEN -ln(least(greatest(score, 1e-15), 1 - 1e-15))
                       ELSE -ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)) END) AS log_loss
       FROM p GROUP BY ALL),
reg AS (SELECT DISTINCT ON (model_name, model_version) model_name, model_version, params FROM model_registry),
allm AS (SELECT f.model_name, f.model_version, CAST(n AS BIGINT) AS rows, acc AS accuracy,
                (p0 * s0 + p1 * s1) / n AS precision, (r0 * s0 + r1 * s1) / n AS recall,
                (f1_0 * s0 + f1_1 * s1) / n AS f1, auc.auc, ll.log_loss, reg.params
         FROM f JOIN auc USING (model_name, model_version) JOIN ll USING (model_name, model_version)
         LEFT JOIN reg USING (model_name, model_version))
SELECT *, CAST(rank() OVER (ORDER BY auc DESC NULLS LAST) AS INTEGER) AS rank FROM allm"""

METRICS_BY_COUNTRY_SQL = f"""WITH p AS ({SCORED_PAIRS_SQL}),{_AUC.format(g="model_name, model_version, Geography")},
b AS (SELECT model_name, model_version, Geography, CAST(count(*) AS BIGINT) AS rows,
             avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(predicted) AS predicted_rate, avg(label) AS observed_rate FROM p GROUP BY ALL)
SELECT b.model_name, b.model_version, b.Geography, rows, accuracy, auc, predicted_rate, observed_rate
FROM b JOIN auc USING (model_name, model_version, Geography)"""
