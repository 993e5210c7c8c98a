"""Seeded exact-size splits, and SMOTE.

Splits rank rows by a seeded 64-bit hash of their key. The cut points are found
by selection rather than a global sort: a histogram of the top hash bits locates
the bucket holding the k-th row, the bucket is refined on the next bits, and
only a small final bucket is sorted. Membership depends on the seed and the key
alone, never on partitioning, features or label.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.ordering import rank_rows

# Final buckets of at most this many rows are sorted to find a cut exactly.
SELECT_SORT_LIMIT = 20_000


def seeded_hash(seed: int, keys: list[str]) -> Column:
    """64-bit hash of (seed, keys): a fixed pseudo-random order of rows."""
    return F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) for k in keys])


def uniform(seed: int, index: Column, salt: str) -> Column:
    """A uniform double in [0, 1) drawn from (seed, index, salt)."""
    h = F.xxhash64(F.lit(seed).cast("long"), index.cast("long"), F.lit(salt))
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def _kth_smallest(df: DataFrame, order: list[str], k: int) -> tuple:
    """The k-th smallest (1-based) tuple of ``order`` columns; ``order[0]`` is a 64-bit hash.

    Histogram selection: count rows per 16-bit slice of the hash, keep the slice
    holding the k-th row, and descend to the next 16 bits until the slice is
    small enough to sort. Each pass is one partial aggregate; only bucket counts
    (at most 65,536 rows) and the final small slice reach the driver.
    """
    h = F.col(order[0])
    current = df.select(*order)
    for shift in (48, 32, 16, 0):
        bucket = F.shiftright(h, shift) if shift == 48 else F.shiftright(h, shift).bitwiseAND(0xFFFF)
        counts = sorted((r[0], r[1]) for r in current.groupBy(bucket.alias("b")).count().collect())
        total = sum(c for _, c in counts)
        if total <= SELECT_SORT_LIMIT:
            break
        seen = 0
        chosen = None
        for b, c in counts:
            if seen + c >= k:
                chosen = b
                break
            seen += c
        current = current.filter(bucket == F.lit(chosen))
        k -= seen
    rows = current.orderBy(*order).offset(k - 1).limit(1).collect()
    return tuple(rows[0])


def exact_split(
    df: DataFrame, keys: list[str], seed: int, sizes: list[tuple[str, int]], rest: str
) -> DataFrame:
    """Add ``split``: the first sizes[0][1] rows in seeded-hash order get sizes[0][0], the
    next sizes[1][1] get sizes[1][0], and so on; all other rows get ``rest``."""
    hashed = df.withColumn("_h", seeded_hash(seed, keys))
    order = ["_h", *keys]
    label = F.lit(rest)
    cuts = []
    position = 0
    for name, size in sizes:
        position += size
        if size > 0:
            cuts.append((name, _kth_smallest(hashed, order, position)))
    tup = F.struct(*[F.col(c) for c in order])
    for name, cut in reversed(cuts):
        bound = F.struct(*[F.lit(v).cast(hashed.schema[c].dataType).alias(c) for c, v in zip(order, cut)])
        label = F.when(tup <= bound, F.lit(name)).otherwise(label)
    return hashed.withColumn("split", label).drop("_h")


def holdout_sizes(n: int, test_fraction: float = 0.2) -> int:
    return math.ceil(test_fraction * n)


def three_way_sizes(n: int, test_fraction: float = 0.2, validation_fraction: float = 0.25) -> tuple[int, int]:
    t = math.ceil(test_fraction * n)
    return t, math.ceil(validation_fraction * (n - t))


def smote(
    points: DataFrame,
    neighbours: DataFrame,
    keys: list[str],
    n_new: int,
    seed: int = 123,
    k: int = 5,
) -> DataFrame:
    """``n_new`` synthetic minority rows: base + u * (neighbour - base), one u for all features.

    Each synthetic row i draws its base row, one of the base's k neighbours and u
    from seeded hashes of i, so the draws are fixed by the seed and independent
    of partitioning. The draws become two equi-joins; no row is ever compared
    with more than its own base and neighbour.
    """
    spark = points.sparkSession
    m = points.count()
    if m <= k:
        raise ValueError(f"need more than {k} minority rows to oversample, got {m}")
    if n_new <= 0:
        return spark.createDataFrame(
            [], "synthetic_id bigint, base_RowNumber bigint, base_CustomerId bigint, neighbour_RowNumber bigint, "
            "neighbour_CustomerId bigint, u double, features array<double>, label int"
        )
    indexed = rank_rows(points.select(*keys, "features"), keys, name="_idx")
    draws = spark.range(1, n_new + 1).select(
        (-F.col("id")).alias("synthetic_id"),
        (F.floor(uniform(seed, F.col("id"), "base") * m) + 1).cast("long").alias("_idx"),
        (F.floor(uniform(seed, F.col("id"), "neighbour") * k) + 1).cast("int").alias("neighbour_rank"),
        uniform(seed, F.col("id"), "step").alias("u"),
    )
    base = draws.join(indexed.select("_idx", *[F.col(c).alias(f"base_{c}") for c in keys], F.col("features").alias("_bf")), "_idx")
    nb = neighbours.select(
        *[F.col(c).alias(f"base_{c}") for c in keys], "neighbour_rank", *[f"neighbour_{c}" for c in keys]
    )
    with_nb = base.join(nb, [*[f"base_{c}" for c in keys], "neighbour_rank"])
    nb_feat = points.select(*[F.col(c).alias(f"neighbour_{c}") for c in keys], F.col("features").alias("_nf"))
    full = with_nb.join(nb_feat, [f"neighbour_{c}" for c in keys])
    feats = F.zip_with("_bf", "_nf", lambda b, q: b + F.col("u") * (q - b))
    return full.select(
        F.col("synthetic_id").cast("bigint"),
        *[F.col(f"base_{c}") for c in keys],
        *[F.col(f"neighbour_{c}") for c in keys],
        "u",
        feats.alias("features"),
        F.lit(1).cast("int").alias("label"),
    )
