"""A saved model as a column function, and as the SQL function ``PREDICT``.

A JVM model cannot be called from a Python worker, so the fitted classifier is
exported once to NumPy arrays (for trees: split feature, threshold, children and
leaf values per node; for logistic regression: coefficients) and evaluated in an
Arrow-batched ``pandas_udf``. Tree ensembles are read from the model's saved
``data`` folder, a small Parquet table, so export needs no walk over JVM
objects. The arrays are shipped in a broadcast variable; the scoring function
closes over nothing from this package, so workers need only NumPy and pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tree_arrays(spark: SparkSession, model_path: str, value: str) -> list[dict]:
    """Per tree: feature, threshold, left, right and leaf value arrays indexed by node id."""
    data = spark.read.parquet(f"{model_path}/data")
    rows = data.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
    ).collect()
    trees: dict[int, list] = {}
    for r in rows:
        trees.setdefault(r["treeID"], []).append(r)
    out = []
    for tid in sorted(trees):
        nodes = trees[tid]
        size = max(n["id"] for n in nodes) + 1
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size, dtype=np.float64)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        leaf = np.zeros(size, dtype=np.float64)
        leaf0 = np.zeros(size, dtype=np.float64)
        for n in nodes:
            i = n["id"]
            left[i] = n["left"]
            right[i] = n["right"]
            if n["left"] >= 0:
                feature[i] = n["feature"]
                threshold[i] = n["threshold"][0]
            elif value == "class_shares":
                stats = [float(v) for v in n["stats"]]
                total = 0.0
                for v in stats:
                    total += v
                if total != 0 and len(stats) > 1:
                    leaf0[i] = stats[0] / total
                    leaf[i] = stats[1] / total
            else:
                leaf[i] = n["prediction"]
        out.append(
            {"feature": feature, "threshold": threshold, "left": left, "right": right, "leaf": leaf, "leaf0": leaf0}
        )
    return out


def export_model(spark: SparkSession, pipeline: PipelineModel, saved_path: str) -> dict:
    """Plain arrays describing the classifier stage of a saved pipeline."""
    clf = pipeline.stages[-1]
    stage_path = _stage_path(spark, saved_path, len(pipeline.stages) - 1)
    if isinstance(clf, RandomForestClassificationModel):
        return {"kind": "forest", "trees": _tree_arrays(spark, stage_path, "class_shares")}
    if isinstance(clf, GBTClassificationModel):
        return {
            "kind": "boosted",
            "trees": _tree_arrays(spark, stage_path, "prediction"),
            "weights": np.asarray(clf.treeWeights, dtype=np.float64),
        }
    if isinstance(clf, LogisticRegressionModel):
        return {
            "kind": "logistic",
            "coef": clf.coefficients.toArray().astype(np.float64),
            "intercept": float(clf.intercept),
        }
    raise TypeError(f"cannot export {type(clf).__name__}")


def _stage_path(spark: SparkSession, saved_path: str, index: int) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{saved_path}/stages")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{index}_"):
            return status.getPath().toString()
    raise FileNotFoundError(f"stage {index} not found under {saved_path}")


def _make_scorers():
    """Scoring helpers defined in a closure, so they are shipped to workers by value."""

    def churn_probability(exported: dict, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of ``x`` (NaN goes right at every split).

        Additions follow the order Spark uses: trees in order, then normalisation.
        """
        n = x.shape[0]
        rows = np.arange(n)

        def reach(tree):
            idx = np.zeros(n, dtype=np.int64)
            while True:
                inner = tree["left"][idx] >= 0
                if not inner.any():
                    return idx
                f = tree["feature"][idx]
                val = x[rows, np.where(inner, f, 0)]
                go_left = val <= tree["threshold"][idx]
                nxt = np.where(go_left, tree["left"][idx], tree["right"][idx])
                idx = np.where(inner, nxt, idx)

        kind = exported["kind"]
        if kind == "forest":
            ones = np.zeros(n)
            zeros = np.zeros(n)
            for tree in exported["trees"]:
                at = reach(tree)
                zeros = zeros + tree["leaf0"][at]
                ones = ones + tree["leaf"][at]
            return ones / (zeros + ones)
        if kind == "boosted":
            margin = np.zeros(n)
            for w, tree in zip(exported["weights"], exported["trees"]):
                margin = margin + w * tree["leaf"][reach(tree)]
            return 1.0 / (1.0 + np.exp(-2.0 * margin))
        if kind == "logistic":
            margin = x @ exported["coef"] + exported["intercept"]
            return 1.0 / (1.0 + np.exp(-margin))
        raise ValueError(kind)


    def matrix(cols) -> np.ndarray:
        return np.column_stack(
            [pd.to_numeric(c, errors="coerce").astype("float64").to_numpy(na_value=np.nan) for c in cols]
        )

    return churn_probability, matrix


churn_probability, _matrix = _make_scorers()


def model_udf(spark: SparkSession, exported: dict) -> callable:
    """A column function of the model's input columns, in order, returning 0/1 predictions."""
    shipped = spark.sparkContext.broadcast(exported)
    score = churn_probability
    matrix = _matrix

    @F.pandas_udf(T.LongType())
    def predict(*cols: pd.Series) -> pd.Series:
        p = score(shipped.value, matrix(cols))
        return pd.Series((p > 0.5).astype(np.int64))

    return predict


def register_predict(spark: SparkSession, models: dict[str, dict], name: str = "PREDICT") -> None:
    """Register ``name`` for SQL: ``PREDICT('<model>/<version>', col1, col2, ...)`` gives 0/1.

    ``models`` maps '<model>/<version>' to exported arrays. An id that is not in
    ``models`` makes the query fail.
    """
    shipped = spark.sparkContext.broadcast(models)
    score = churn_probability
    matrix = _matrix

    @F.pandas_udf(T.LongType())
    def predict(model_id: pd.Series, *cols: pd.Series) -> pd.Series:
        out = np.zeros(len(model_id), dtype=np.int64)
        known = shipped.value
        for mid in pd.unique(model_id):
            if mid not in known:
                raise KeyError(f"unknown model {mid}")
            mask = (model_id == mid).to_numpy()
            x = matrix([c[mask] for c in cols])
            out[mask] = (score(known[mid], x) > 0.5).astype(np.int64)
        return pd.Series(out)

    spark.udf.register(name, predict)


def apply_udf(fn, columns: list[str]) -> Column:
    return fn(*[F.col(c).cast("double") for c in columns])
