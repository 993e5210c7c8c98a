"""Classification metrics over tables of (label, prediction, score), grouped by model.

All metrics are aggregates: the counts behind them are computed with partial
aggregation, so a table of any size reduces to a few rows per group before it is
shuffled. Exact ROC AUC needs, per distinct score, the number of negatives
scored below it; that running total comes from the distributed helper in
:mod:`churnflow.operators.ordering` rather than a one-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.operators.ordering import running_totals

LOG_LOSS_EPS = 1e-15


def latest_per_key(df: DataFrame, group: list[str], keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per (group, key): the greatest ``order`` tuple (e.g. latest time, then larger score).

    A partial ``max(struct)`` aggregate, so repeated rows of a hot key are folded on
    each map task before the shuffle.
    """
    others = [c for c in df.columns if c not in group and c not in keys and c not in order]
    best = df.groupBy(*group, *keys).agg(F.max(F.struct(*order, *others)).alias("_best"))
    return best.select(*group, *keys, *[F.col(f"_best.{c}").alias(c) for c in order + others])


def outcome_counts(pairs: DataFrame, group: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp per group."""
    y = F.col(label)
    p = F.col(predicted)
    return pairs.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def confusion_matrix(pairs: DataFrame, group: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts per (group, label, predicted) with all four cells, empty ones as 0."""
    counts = outcome_counts(pairs, group, label, predicted)
    cells = F.array(
        *[
            F.struct(F.lit(y).alias(label), F.lit(p).cast("bigint").alias(predicted), F.col(c).alias("count"))
            for y, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(*group, F.inline(cells))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of each class and accuracy to an outcome-counts table."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    out = counts.withColumns(
        {
            "n": total,
            "p1": _safe_div(tp, tp + fp),
            "r1": _safe_div(tp, tp + fn),
            "p0": _safe_div(tn, tn + fn),
            "r0": _safe_div(tn, tn + fp),
            "s1": tp + fn,
            "s0": tn + fp,
            "accuracy": _safe_div(tp + tn, total),
        }
    )
    return out.withColumns({"f1_1": _f1(F.col("p1"), F.col("r1")), "f1_0": _f1(F.col("p0"), F.col("r0"))})


def _weighted(metric0: str, metric1: str) -> Column:
    return _safe_div(F.col(metric0) * F.col("s0") + F.col(metric1) * F.col("s1"), F.col("n"))


def classification_report(counts: DataFrame, group: list[str]) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' per group."""
    m = per_class_metrics(counts)
    acc = F.col("accuracy")

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", acc, acc, acc, F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", _weighted("p0", "p1"), _weighted("r0", "r1"), _weighted("f1_0", "f1_1"), F.col("n")),
    )
    return m.select(*group, F.inline(rows))


def weighted_metrics(counts: DataFrame, group: list[str]) -> DataFrame:
    """Support-weighted precision, recall and F1 per group."""
    m = per_class_metrics(counts)
    return m.select(
        *group,
        _weighted("p0", "p1").alias("precision"),
        _weighted("r0", "r1").alias("recall"),
        _weighted("f1_0", "f1_1").alias("f1"),
    )


def accuracy(counts: DataFrame, group: list[str]) -> DataFrame:
    m = per_class_metrics(counts)
    return m.select(*group, F.col("n").cast("bigint").alias("rows"), "accuracy")


def score_counts(pairs: DataFrame, group: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return pairs.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("neg"),
    )


def _auc_from_ranked(ranked: DataFrame, group: list[str]) -> DataFrame:
    agg = ranked.groupBy(*group).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0)).alias("_u"),
    )
    auc = F.when(
        (F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*group, "positives", "negatives", auc.alias("auc"))


def roc_auc(pairs: DataFrame, group: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties half.

    Grouping by distinct score, AUC = sum(pos * (negatives below + neg / 2)) / (P N).
    NULL when a group lacks a class.
    """
    counts = score_counts(pairs, group, score, label)
    ranked = running_totals(counts, [score], {"neg_below": "neg"}, group_by=group)
    return _auc_from_ranked(ranked, group)


def approx_roc_auc(
    pairs: DataFrame, group: list[str], score: str = "score", label: str = "label", bins: int = 1 << 16
) -> DataFrame:
    """ROC AUC from ``bins`` equal-width score bins on [0, 1]; scores in one bin count as tied.

    Memory per group is bounded by the number of bins, so the running total is an
    ordinary window over at most ``bins`` rows per group. Error is at most half
    the share of positive-negative pairs that fall in a common bin.
    """
    b = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(F.col(score) * bins).cast("long")))
    binned = pairs.select(*group, b.alias("_bin"), label)
    counts = score_counts(binned, group, "_bin", label)
    below = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return _auc_from_ranked(ranked, group)


def log_loss(pairs: DataFrame, group: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Mean negative log-likelihood of the label, scores clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col(score), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    nll = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return pairs.groupBy(*group).agg(F.avg(nll).alias("log_loss"))
