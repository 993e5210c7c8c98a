"""Distributed order statistics: running totals, global ranks and exact quantiles.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) runs in one
task. Here rows are range-partitioned on the order keys instead, each partition
computes its local running totals, the result is checkpointed (range bounds are
sampled, so the split must be fixed once), and each partition then adds the
totals of the partitions before it. Only one small row per (partition, group)
reaches the join that adds those offsets.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.session import checkpointed, shuffle_partitions

# Offsets tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS_LIMIT = 200_000
BINS = 4_096  # of the histogram that tells where an order statistic lies


def _local_prefix(group_cols: list[str], weight_pairs: list[tuple[str, str]]):
    """Build the per-partition function: exclusive running sums within each group.

    The function refers to nothing from this package, so workers need only
    pandas and NumPy.
    """

    def same(a, b) -> bool:
        if a is None or (not isinstance(a, (str, bytes)) and pd.isna(a)):
            return b is None or (not isinstance(b, (str, bytes)) and pd.isna(b))
        return a == b

    def run(batches):
        carry_key = None
        carry = None
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                for out, _ in weight_pairs:
                    pdf[out] = pd.Series([], dtype="int64")
                yield pdf
                continue
            w = np.column_stack(
                [pdf[col].fillna(0).to_numpy(dtype="int64") for _, col in weight_pairs]
            )
            start = np.zeros(n, dtype=bool)
            start[0] = True
            for c in group_cols:
                s = pdf[c]
                prev = s.shift(1)
                diff = ~((s == prev) | (s.isna() & prev.isna()))
                diff.iloc[0] = False
                start |= diff.to_numpy(dtype=bool)
            if carry is None:
                continues = False
            elif group_cols:
                continues = all(same(pdf[c].iloc[0], k) for c, k in zip(group_cols, carry_key))
            else:
                continues = True
            excl = np.cumsum(w, axis=0) - w
            gid = np.cumsum(start) - 1
            within = excl - excl[np.flatnonzero(start)][gid]
            if continues:
                within[gid == 0] += carry
            carry = within[n - 1] + w[n - 1]
            carry_key = tuple(pdf[c].iloc[n - 1] for c in group_cols)
            for j, (out, _) in enumerate(weight_pairs):
                pdf[out] = within[:, j]
            yield pdf

    return run


def running_totals(
    df: DataFrame,
    order_by: list[str],
    weights: dict[str, str] | None = None,
    group_by: list[str] | tuple = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add exclusive running sums in ascending ``order_by`` order within each group.

    ``weights`` maps output column to an integer weight column; the output holds,
    for each row, the sum of that weight over the rows strictly before it in its
    group. Without ``weights`` one column ``rows_before`` counts the rows before.
    Rows with equal order keys keep an arbitrary but fixed order, so pass unique
    keys where ties matter.
    """
    spark = df.sparkSession
    group_by = list(group_by)
    order_by = list(order_by)
    if weights is None:
        df = df.withColumn("_one", F.lit(1).cast("long"))
        weights = {"rows_before": "_one"}
    parts = num_partitions or shuffle_partitions(spark)
    staged = (
        df.repartitionByRange(parts, *group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(
        list(staged.schema.fields) + [T.StructField(out, T.LongType(), False) for out in weights]
    )
    local = checkpointed(staged.mapInPandas(_local_prefix(group_by, list(weights.items())), schema))

    totals = local.groupBy("_part", *group_by).agg(
        *[F.sum(col).alias(f"_t_{out}") for out, col in weights.items()]
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in group_by],
        *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in weights],
    )
    if offsets.count() <= BROADCAST_ROWS_LIMIT:
        offsets = F.broadcast(offsets)
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_by]
    joined = local.join(offsets, on=cond, how="inner")
    result = joined.select(
        *[F.col(c) for c in df.columns if c != "_one"],
        *[(F.col(out) + F.col(f"_o_{out}")).alias(out) for out in weights],
    )
    return result


def rank_rows(
    df: DataFrame, order_by: list[str], name: str = "rank", group_by: list[str] | tuple = (), size: str | None = None
) -> DataFrame:
    """1..n position of each row of its group in ``order_by`` order (give unique keys).

    Rows are range-partitioned and sorted, and numbered where they lie. One small row per
    (partition, group) then tells how many rows of the group lie in earlier partitions.
    NULL keys come first. Everything stays in the JVM; pass only the columns you need,
    since they travel with the keys. With ``size``, that column holds n.
    """
    group_by = list(group_by)
    staged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *group_by, *order_by)
    local = checkpointed(
        staged.sortWithinPartitions(*group_by, *order_by).withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", 33)
    held = local.groupBy(part.alias("_part"), *[F.col(g).alias(f"_o_{g}") for g in group_by]).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n")
    )
    group = Window.partitionBy(*[f"_o_{g}" for g in group_by])
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        "_part",
        *[f"_o_{g}" for g in group_by],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"),
        F.sum("_n").over(group).alias("_size"),
    )
    if starts.count() <= BROADCAST_ROWS_LIMIT:
        starts = F.broadcast(starts)
    same = [part == F.col("_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_by]
    sizes = [F.col("_size").alias(size)] if size else []
    return local.join(starts, on=same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name), *sizes)


def to_long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` to (column, value double), dropping NULL and NaN values."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], columns, "column", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _interpolate(values: dict[int, float], n: int, p: float) -> float:
    """Between the two nearest values, rounded as Spark's ``percentile`` rounds."""
    h = (n - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    if values[lo] == values[hi]:
        return values[lo]
    return (hi - h) * values[lo] + (h - lo) * values[hi]


def _bin_of(column: str, low: float | None, high: float | None) -> Column:
    """Number of the bin that holds a value: even ones from ``low`` to ``high``, one below for
    -infinity and one above for infinity. Greater values never have a smaller bin."""
    x = F.col(column)
    width = (high - low) / BINS if low is not None else 0.0
    even = F.floor((x - low) / width) if 0 < width < math.inf and (high - low) / width <= BINS + 1 else F.lit(0)
    return F.when(x == math.inf, BINS + 2).when(x == -math.inf, -1).when(x.isNotNull(), even).cast("int")


def order_statistics(
    df: DataFrame, columns: list[str], places: Callable[[int], list[int]]
) -> tuple[dict[str, int], dict[str, dict[int, tuple[float, int]]]]:
    """Exact values at some places (from 0) of each column in ascending order; NULL and NaN ignored.

    ``places`` lists them for a number of values. Returns that number per column, and per
    column and place the value and how many values are smaller. A histogram tells which bin
    holds each place, and only the values of these bins are sorted.
    """
    numbers = {c: F.col(c).cast("double") for c in columns}
    wide = df.select(*[F.when(~F.isnan(x), x).alias(c) for c, x in numbers.items()])
    finite = {c: F.when(F.abs(c) < math.inf, F.col(c)) for c in columns}
    about = wide.agg(*[F.struct(F.count(c), F.min(x), F.max(x)).alias(c) for c, x in finite.items()]).first()
    entries = [F.struct(F.lit(c).alias("column"), _bin_of(c, *about[c][1:]).alias("bin"), F.col(c).alias("value")) for c in columns]
    binned = wide.select(F.inline(F.array(*entries))).filter("bin is not null")
    sizes, wanted = dict.fromkeys(columns, 0), []
    bins: dict[str, list[tuple[int, int]]] = {c: [] for c in columns}
    for column, number, count in sorted(tuple(r) for r in binned.groupBy("column", "bin").count().collect()):
        bins[column].append((number, sizes[column]))
        sizes[column] += count
    for c in columns:
        for at in sorted(set(places(sizes[c]))) if sizes[c] else []:
            number, before = bins[c][bisect_right(bins[c], at, key=lambda b: b[1]) - 1]
            wanted.append((c, number, at, before))
    found: dict[str, dict[int, tuple[float, int]]] = {c: {} for c in columns}
    if not wanted:
        return sizes, found
    need = F.broadcast(df.sparkSession.createDataFrame(wanted, "column string, bin int, place long, earlier long"))
    near = binned.join(F.broadcast(need.select("column", "bin").distinct()), ["column", "bin"], "left_semi")
    counted = near.groupBy("column", "bin", "value").agg(F.count("*").alias("cnt"))
    ranked = running_totals(counted, ["value"], {"before": "cnt"}, group_by=["column", "bin"])
    within = F.col("place") - F.col("earlier")
    hits = ranked.join(need, ["column", "bin"]).filter((within >= F.col("before")) & (within < F.col("before") + F.col("cnt")))
    for r in hits.select("column", "place", "value", (F.col("earlier") + F.col("before")).alias("smaller")).collect():
        found[r["column"]][r["place"]] = (r["value"], r["smaller"])
    return sizes, found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float] | None]:
    """Linearly interpolated quantiles (position 1 + p(n-1)) of each column; NULL and NaN ignored.

    Only the order statistics that the quantiles need are looked up, by
    :func:`order_statistics`. The rounding is the same for every table size. Returns
    ``None`` for a column without values.
    """
    sizes, found = order_statistics(
        df, columns, lambda n: [at for p in probs for at in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))]
    )
    values = {c: {at: value for at, (value, _) in found[c].items()} for c in columns}
    return {c: [_interpolate(values[c], sizes[c], p) for p in probs] if sizes[c] else None for c in columns}
