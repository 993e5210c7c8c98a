"""Nearest neighbours by inner product from randomly rotated one-bit codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_LEVELS = 255  # steps that a rotated query's coordinates are rounded to
CERTAINTY = 2.5  # standard deviations in the error bound of an estimate
ROWS_PER_BLOCK = 32768
QUERIES_PER_BLOCK = 4096
QUERIES_AT_ONCE = 64


class RotatedCodes:
    """One bit per rotated dimension of each vector, and the numbers to correct with.

    A vector is its distance from the centre times a direction; the direction is
    rotated at random and only the signs are kept, packed in 64-bit words.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        n, dims = vectors.shape
        self.rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
        self.centre = vectors.mean(axis=0)
        moved = (vectors - self.centre) @ self.rotation
        self.radius = np.linalg.norm(moved, axis=1)
        signs = moved > 0
        padded = np.zeros((n, -(-dims // 64) * 64), bool)
        padded[:, :dims] = signs
        self.codes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
        self.ones = signs.sum(axis=1)
        aligned = np.abs(moved).sum(axis=1) / (np.sqrt(dims) * np.maximum(self.radius, 1e-300))
        self.aligned = np.clip(aligned, 1e-9, 1)  # cosine between a direction and its code
        self.spread = np.sqrt(1 - self.aligned**2) / self.aligned / np.sqrt(max(1, dims - 1))

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (queries by vectors) and the bound on their error."""
        dims = queries.shape[1]
        turned = queries @ self.rotation
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(turned, axis=1, keepdims=True) / QUERY_LEVELS, 1e-300)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        sums = np.zeros((len(queries), len(self.codes)), np.int32)
        for bit in range(8):
            padded = np.zeros((len(queries), self.codes.shape[1] * 64), bool)
            padded[:, :dims] = levels >> bit & 1
            planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
            for word in range(planes.shape[1]):
                sums += np.bitwise_count(planes[:, word, None] & self.codes[None, :, word]).astype(np.int32) << bit
        # sum over set bits less the sum over the others, from the sum over set bits alone
        signed = 2 * (step * sums + low * self.ones) - (step * levels.sum(axis=1, keepdims=True) + low * dims)
        scale = self.radius / (np.sqrt(dims) * self.aligned)
        size = np.linalg.norm(queries, axis=1, keepdims=True)
        return signed * scale + queries @ self.centre[:, None], CERTAINTY * size * (self.radius * self.spread) + dims * step / 2 * scale


def best_in_block(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """The ``k`` best of a block for each query, by exact inner products in double precision.

    The vectors with the largest estimates are scored first; every other one whose
    estimate plus error bound reaches the k-th best of those is scored too.
    """
    codes, found = RotatedCodes(vectors), []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at : at + QUERIES_AT_ONCE]
        estimates, errors = codes.estimates(some)
        own = query_ids[at : at + QUERIES_AT_ONCE, None] == ids[None, :]
        estimates[own] = -np.inf
        first = min(len(ids), 4 * k)
        top = np.argpartition(-estimates, first - 1, axis=1)[:, :first]
        for q in range(len(some)):
            exact = vectors[top[q]] @ some[q]
            exact[own[q, top[q]]] = -np.inf
            least = np.partition(exact, -k)[-k] if len(exact) > k else -np.inf
            near = np.nonzero((estimates[q] + errors[q] >= least) & ~own[q])[0]
            scores = np.einsum("ij,j->i", vectors[near], some[q])
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query_ids[at + q]), ids[near[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vec`` of rows with an id and a finite, non-zero vector without nulls."""
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vec"))
    fine = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    return rows.where(F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & fine)


def nearest_by_product(
    table: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` picks.

    ``is_query`` is a condition on ``vec_id``. Rows and queries are dealt into blocks of
    bounded size, and each block of queries meets each block of rows in one task, which
    returns at most ``k`` rows a query. Vectors that are null, zero, or hold null or
    non-finite numbers take no part, nor do those of another length than most; a row is
    never its own neighbour. Ties go to the smaller id, and a query with fewer
    candidates gets them all.

    Returns ``query_id, rank, vec_id, score``; an empty table gives none.
    """
    rows = usable_vectors(table, id_col, vector_col)
    sizes = rows.groupBy(F.size("vec").alias("dims")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries"))
    most = sizes.orderBy(F.desc("n"), "dims").first()
    dims, n, queries = (most["dims"], most["n"], most["queries"]) if most else (0, 0, 0)
    rows = rows.where(F.size("vec") == dims)
    blocks, query_blocks = max(1, -(-n // ROWS_PER_BLOCK)), max(1, -(-queries // QUERIES_PER_BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = rows.withColumn("block", dealt(blocks)).withColumn("queries", every(query_blocks))
    right = rows.where(is_query).withColumn("queries", dealt(query_blocks)).withColumn("block", every(blocks))

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_block(
            asked["vec_id"].to_numpy(), np.stack(asked["vec"]), some["vec_id"].to_numpy(), np.stack(some["vec"]), k
        )

    found = left.groupBy("queries", "block").cogroup(right.groupBy("queries", "block"))
    found = found.applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
