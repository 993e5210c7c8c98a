"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.session import materialize


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two long columns, ``a`` and ``b``. Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node it sees, until no
    link changes; the number of rounds grows with the logarithm of a component's
    diameter. Minima are aggregated before they are shuffled, and no node's
    neighbours are ever gathered in one row. Each round is checkpointed in the shared
    folder.

    Returns ``node`` and ``component`` for nodes whose component has a smaller node.
    """
    edges = materialize(_downward(links.select("a", "b")))
    state = _state(edges)
    for _ in range(max_rounds):
        if not state[0]:
            break
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        edges = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(_downward(hung.union(least)))
        before, state = state, _state(edges)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    a, b = F.greatest("a", "b"), F.least("a", "b")
    return links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
