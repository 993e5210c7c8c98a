"""Profiling: column summaries, distinct counts, roles, quantiles, outliers, histograms.

Per-column work is done on an unpivoted (column, value) view of the table so
that one shuffle serves every column, and distinct values are counted with a
partial aggregate before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.operators.ordering import exact_quantiles, to_long_values

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

# A column with at most this many distinct values is categorical.
CATEGORICAL_MAX_DISTINCT = 5


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _present_value(df: DataFrame, c: str):
    """The column's value where present, NULL where missing (NaN counts as missing)."""
    return F.when(~_is_missing(df, c), F.col(c))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct present values per column: (column, distinct).

    Numeric columns are unpivoted as doubles (exact for integers below 2^53;
    0.0 and -0.0 are one value) and string columns as strings, so no value is
    formatted as text just to be counted. Distinct (column, value) pairs are
    found with a partial aggregate before the shuffle.
    """
    numeric = [c for c in columns if isinstance(df.schema[c].dataType, NUMERIC_TYPES)]
    text = [c for c in columns if c not in numeric]
    parts = []
    if numeric:
        wide = df.select(
            *[F.when(_present_value(df, c) == 0, F.lit(0.0)).otherwise(_present_value(df, c).cast("double")).alias(c)
              for c in numeric]
        )
        parts.append(wide.unpivot([], numeric, "column", "value"))
    if text:
        wide = df.select(*[_present_value(df, c).cast("string").alias(c) for c in text])
        parts.append(wide.unpivot([], text, "column", "value"))
    counts = None
    for long in parts:
        per_value = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("_n"))
        part = per_value.groupBy("column").agg(F.count("*").alias("distinct"))
        counts = part if counts is None else counts.unionByName(part)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    return (
        F.broadcast(names)
        .join(counts, "column", "left")
        .select("column", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: type, present, missing, distinct, and min/max/mean/stddev for numbers.

    One wide aggregate gives counts and moments (``stddev_samp`` is numerically
    stable and partially aggregated); distinct counts come from
    :func:`distinct_counts`.
    """
    spark = df.sparkSession
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        present = _present_value(df, c)
        aggs.append(F.count(present).alias(f"p{i}"))
        if isinstance(dtype, NUMERIC_TYPES):
            num = present.cast("double")
            aggs += [
                F.min(num).alias(f"mn{i}"),
                F.max(num).alias(f"mx{i}"),
                F.avg(num).alias(f"av{i}"),
                F.stddev_samp(num).alias(f"sd{i}"),
            ]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{k}{i}") for k in ("mn", "mx", "av", "sd")]
    wide = df.agg(*aggs)
    stats = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                        F.col(f"p{i}").cast("bigint").alias("present"),
                        (F.col("_rows") - F.col(f"p{i}")).cast("bigint").alias("missing"),
                        F.col(f"mn{i}").alias("min"),
                        F.col(f"mx{i}").alias("max"),
                        F.col(f"av{i}").alias("mean"),
                        F.col(f"sd{i}").alias("stddev"),
                        F.lit(i).alias("_pos"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    distinct = distinct_counts(df, columns)
    out = stats.join(F.broadcast(distinct), "column", "left")
    return out.orderBy("_pos").select(
        "column", "type", "present", "missing", "distinct", "min", "max", "mean", "stddev"
    )


def _sketch_input(df: DataFrame, c: str):
    """A value the HLL sketch accepts: integers and strings as they are, other numbers
    by a 64-bit hash of their value (0.0 and -0.0 alike)."""
    dtype = df.schema[c].dataType
    v = _present_value(df, c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.StringType)):
        return v
    normalized = F.when(v == 0, F.lit(0.0)).otherwise(v.cast("double"))
    return F.when(normalized.isNotNull(), F.xxhash64(normalized))


def approx_distinct_counts(df: DataFrame, columns: list[str], lg_k: int = 14, exact_below: int = 100) -> DataFrame:
    """Estimated distinct present values per column, in one pass with small memory.

    One mergeable HyperLogLog sketch per column (``hll_sketch_agg``, 2^lg_k
    buckets, about 0.8% standard error at the default) is built with partial
    aggregation. Columns whose estimate is small (at most twice ``exact_below``)
    are recounted exactly, which stays cheap because such columns have few values.
    """
    spark = df.sparkSession
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    estimates = {c: float(row[c] or 0) for c in columns}
    small = [c for c in columns if estimates[c] <= 2 * exact_below]
    if small:
        for r in distinct_counts(df, small).collect():
            estimates[r["column"]] = float(r["distinct"])
    return spark.createDataFrame([(c, estimates[c]) for c in columns], "column string, estimate double")


def column_roles(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Role per column: 'target', 'categorical' (strings, or at most 5 values) or 'numeric'."""
    counts = distinct_counts(df, columns)
    string_cols = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    role = (
        F.when(F.col("column") == F.lit(target), "target")
        .when(F.col("column").isin(string_cols) if string_cols else F.lit(False), "categorical")
        .when(F.col("distinct") <= CATEGORICAL_MAX_DISTINCT, "categorical")
        .otherwise("numeric")
    )
    return counts.select("column", role.alias("role"), "distinct")


def numeric_columns(df: DataFrame, columns: list[str], target: str) -> list[str]:
    """Columns labelled numeric by :func:`column_roles`, in table order (a small collect)."""
    roles = {r["column"]: r["role"] for r in column_roles(df, columns, target).collect()}
    return [c for c in columns if roles.get(c) == "numeric"]


def five_number_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Minimum, quartiles and maximum of each column, linearly interpolated."""
    spark = df.sparkSession
    q = exact_quantiles(df, columns, [0.0, 0.25, 0.5, 0.75, 1.0])
    rows = [(c, *(q[c] if q[c] else [None] * 5)) for c in columns]
    return spark.createDataFrame(
        rows, "column string, min double, q1 double, median double, q3 double, max double"
    )


def box_outliers(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot whiskers and counts of values beyond the fences, per column.

    Quartiles come from :func:`exact_quantiles`; the fences are then inlined as
    literals into one conditional aggregate over the table.
    """
    spark = df.sparkSession
    q = exact_quantiles(df, columns, [0.25, 0.75])
    aggs = []
    bounds = {}
    for i, c in enumerate(columns):
        if not q[c]:
            continue
        q1, q3 = q[c]
        lo = q1 - whisker * (q3 - q1)
        hi = q3 + whisker * (q3 - q1)
        bounds[c] = (q1, q3)
        x = _present_value(df, c).cast("double")
        aggs += [
            F.min(F.when(x >= lo, x)).alias(f"lw{i}"),
            F.max(F.when(x <= hi, x)).alias(f"uw{i}"),
            F.count_if(x < lo).alias(f"b{i}"),
            F.count_if(x > hi).alias(f"a{i}"),
        ]
    if not aggs:
        return spark.createDataFrame(
            [], "column string, q1 double, q3 double, lower_whisker double, upper_whisker double, below bigint, above bigint"
        )
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(bounds[c][0]).cast("double").alias("q1"),
                        F.lit(bounds[c][1]).cast("double").alias("q3"),
                        F.col(f"lw{i}").alias("lower_whisker"),
                        F.col(f"uw{i}").alias("upper_whisker"),
                        F.col(f"b{i}").cast("bigint").alias("below"),
                        F.col(f"a{i}").cast("bigint").alias("above"),
                    )
                    for i, c in enumerate(columns)
                    if c in bounds
                ]
            )
        )
    )


def histogram(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each column's min and max.

    Bins are left-closed; the last also holds the maximum. A constant column
    spans value - 0.5 to value + 0.5. Empty bins are returned with count 0.
    """
    long = to_long_values(df, columns)
    ranges = long.groupBy("column").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    ranges = ranges.select(
        "column",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row per column: the ranges table is as small as the column list.
    ranges = F.broadcast(ranges)
    binned = long.join(ranges, "column").select(
        "column",
        F.least(F.lit(bins), F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1).alias("bin"),
    )
    counts = binned.groupBy("column", "bin").agg(F.count("*").alias("count"))
    grid = ranges.select("column", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left").select(
        "column",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def attribute_values(df: DataFrame, attributes: list[str], extra: list[str]) -> DataFrame:
    """Unpivot ``attributes`` to (attribute, value string), carrying ``extra`` columns."""
    wide = df.select(*extra, *[F.col(a).cast("string").alias(a) for a in attributes])
    return wide.unpivot(extra, attributes, "attribute", "value")


def category_label_counts(df: DataFrame, attributes: list[str], label: str) -> DataFrame:
    """Rows per (attribute, value, label) that occur."""
    long = attribute_values(df, attributes, [label])
    return long.groupBy("attribute", "value", label).agg(F.count("*").cast("bigint").alias("customers"))


def label_rate_by_category(df: DataFrame, attributes: list[str], label: str) -> DataFrame:
    """Observed label rate per (attribute, value)."""
    long = attribute_values(df, attributes, [label])
    agg = long.groupBy("attribute", "value").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("churned"),
    )
    return agg.withColumn("rate", F.col("churned") / F.col("customers"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and share per label value.

    The share divides by the sum over the aggregated rows, one per label value,
    so the window below sees only a handful of rows.
    """
    counts = df.groupBy(label).agg(F.count("*").cast("bigint").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(label, "customers", (F.col("customers") / total).alias("share"))
