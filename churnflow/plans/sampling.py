"""Jobs that split the feature table and rebalance the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import sampling as smp
from churnflow.operators.neighbours import nearest_neighbours
from churnflow.plans.features import FEATURES_AND_LABEL_SQL, build_features, feature_array
from churnflow.schema import FEATURE_COLUMNS, KEY, LABEL, TEST_TABLE_COLUMNS
from churnflow.session import checkpointed
from churnflow.sources.tables import Workspace

DEFAULT_SEED = 123
NEIGHBOURS = 5


def add_holdout_split(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``split`` 'test' for exactly ceil(0.2 n) rows in seeded-hash order, else 'train'."""
    n = features.count()
    return smp.exact_split(features, KEY, seed, [("test", smp.holdout_sizes(n))], "train")


def add_three_way_split(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``split`` 'test' (ceil(0.2 n)), 'validation' (ceil(0.25 (n - test))) or 'train'."""
    n = features.count()
    t, v = smp.three_way_sizes(n)
    return smp.exact_split(features, KEY, seed, [("test", t), ("validation", v)], "train")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80% model rows and 20% test rows of the feature table, seeded and exact in size."""
    rows, _ = build_features(spark, data_dir)
    return add_holdout_split(checkpointed(rows), seed).select(*KEY, "split")


def store_splits(ws: Workspace, split: DataFrame) -> DataFrame:
    """Store split feature rows as one table with a partition for each split.

    Test rows lose their label on the way. Returns the stored rows.
    """
    label = F.when(F.col("split") != "test", F.col(LABEL))
    return ws.replace("feature_splits", split.withColumn(LABEL, label), partition_by=["split"])


def stored_test_rows(stored: DataFrame) -> DataFrame:
    """The test table: identifiers and feature columns. Reads only the test partition."""
    return stored.filter(F.col("split") == "test").select(*TEST_TABLE_COLUMNS)


def split_and_store_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, ws: Workspace | None = None
) -> DataFrame:
    """Split the feature table into train, validation and test rows and store them, the
    test rows without their label."""
    rows, _ = build_features(spark, data_dir)
    split = add_three_way_split(checkpointed(rows), seed)
    return store_splits(ws or Workspace.for_sources(spark, data_dir), split).select(*KEY, "split")


def labelled_points(rows: DataFrame) -> DataFrame:
    """(keys, features array, label) for rows whose features are all present."""
    arr = feature_array(rows, FEATURE_COLUMNS)
    return rows.select(*KEY, arr.alias("features"), F.col(LABEL).alias("label")).filter(
        F.forall("features", lambda x: x.isNotNull())
    )


def _all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = build_features(spark, data_dir)
    return checkpointed(labelled_points(rows))


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other churned customers of every churned customer (exact)."""
    pts = _all_points(spark, data_dir).filter(F.col("label") == 1)
    return nearest_neighbours(pts, KEY, NEIGHBOURS)


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near churned neighbours from the cells closest to each customer only."""
    pts = _all_points(spark, data_dir).filter(F.col("label") == 1)
    return nearest_neighbours(pts, KEY, NEIGHBOURS, exact=False)


def oversample(points: DataFrame, seed: int = DEFAULT_SEED, k: int = NEIGHBOURS) -> DataFrame:
    """SMOTE rows that bring the churned class up to the size of the other class."""
    counts = {r["label"]: r["count"] for r in points.groupBy("label").count().collect()}
    n_new = counts.get(0, 0) - counts.get(1, 0)
    minority = checkpointed(points.filter(F.col("label") == 1).select(*KEY, "features"))
    if minority.count() <= k:
        raise ValueError(f"need more than {k} churned rows to oversample")
    neighbours = checkpointed(nearest_neighbours(minority, KEY, k))
    return smp.smote(minority, neighbours, KEY, n_new, seed, k)


def balanced(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Original rows and synthetic churned rows in one table, each with its label."""
    original = points.select(
        *KEY,
        F.lit(None).cast("bigint").alias("synthetic_id"),
        F.lit(False).alias("is_synthetic"),
        "features",
        F.col("label").cast("int"),
    )
    made = synthetic.select(
        *[F.lit(None).cast("bigint").alias(c) for c in KEY],
        "synthetic_id",
        F.lit(True).alias("is_synthetic"),
        "features",
        F.col("label").cast("int"),
    )
    return original.unionByName(made)


def smote(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """New churned rows interpolated between churned customers and their near neighbours."""
    return oversample(_all_points(spark, data_dir), seed)


def balanced_training_set(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Original and synthetic rows with equal class sizes, stored for the learners."""
    ws = Workspace.for_sources(spark, data_dir)
    points = _all_points(spark, data_dir)
    return ws.replace("balanced_training_set", balanced(points, oversample(points, seed)))


# Oracle SQL (DuckDB dialect): brute-force neighbours among all churned rows.
_SQ = " + ".join(f"(a.features[{i}] - b.features[{i}]) * (a.features[{i}] - b.features[{i}])" for i in range(1, 19))

MINORITY_NEIGHBORS_SQL = f"""
WITH f AS ({FEATURES_AND_LABEL_SQL}),
p AS (SELECT * FROM f WHERE label = 1 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))),
d AS (SELECT a.RowNumber, a.CustomerId, b.RowNumber AS neighbour_RowNumber, b.CustomerId AS neighbour_CustomerId,
             sqrt({_SQ}) AS distance
      FROM p a JOIN p b ON (a.RowNumber, a.CustomerId) <> (b.RowNumber, b.CustomerId)),
r AS (SELECT *, row_number() OVER (PARTITION BY RowNumber, CustomerId
                                   ORDER BY distance, neighbour_RowNumber, neighbour_CustomerId) AS neighbour_rank FROM d)
SELECT RowNumber, CustomerId, CAST(neighbour_rank AS INTEGER) AS neighbour_rank, neighbour_RowNumber,
       neighbour_CustomerId, distance
FROM r WHERE neighbour_rank <= 5"""
