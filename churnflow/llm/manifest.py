"""Tamper-evident manifest of a data set: Merkle trees with a proof for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.ordering import rank_rows
from churnflow.session import materialize

FAN = 8  # nodes that are hashed together
LEVELS = 4  # levels of a tree that are nested in one row
BLOCK = FAN**LEVELS


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value; ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda found, step: digest(F.concat(step["left"], found, step["right"])))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's level to the root's."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _shared(level: int) -> Column:
    """Whether a tree has more than one node at a level, so that they are hashed together."""
    return F.col("n") > FAN**level


def _blocks(nodes: DataFrame) -> DataFrame:
    """Roll up ``tree, place, n, node`` into one nested row for every 4,096 places.

    The digits of a place, lowest first, are grouped away one after another. All levels
    use one shuffle, by tree and block.
    """
    digits = [F.floor(F.col("place") / FAN**k) % FAN for k in range(LEVELS)]
    rows = nodes.select(
        "tree", F.floor(F.col("place") / BLOCK).alias("block"), "n", "node", *[d.alias(f"d{k}") for k, d in enumerate(digits)]
    ).repartition("tree", "block")
    for level in range(LEVELS):
        higher = [f"d{k}" for k in range(level + 1, LEVELS)]
        rows = rows.groupBy("tree", "block", "n", *higher).agg(
            F.sort_array(F.collect_list(F.struct(f"d{level}", "node"))).alias("run")
        )
        rows = rows.withColumn("run", F.transform("run", lambda x: x["node"]))
        together = digest(F.array_join(F.transform("run", lambda x: x["hash"]), ""))
        only = F.get("run", F.lit(0))["hash"]
        rows = rows.select(
            "tree", "block", "n", *higher, F.struct(F.when(_shared(level), together).otherwise(only).alias("hash"), "run").alias("node")
        )
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every tier; the last tier has one block for each tree."""
    tiers = []
    while True:
        tiers.append(materialize(_blocks(nodes)))
        if (tiers[-1].agg(F.max("n")).first()[0] or 0) <= BLOCK:
            return tiers
        nodes = tiers[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("n") / BLOCK).alias("n"),
            F.struct(F.col("node.hash").alias("hash"), F.col("block").alias("item")).alias("node"),
        )


def _descend(tiers: list[DataFrame], known: DataFrame) -> DataFrame:
    """Explode the blocks from the top tier down to ``tree, node, path, known``.

    ``known`` has ``tree, block, path, known`` for the top tier. What is known of a block
    meets it by grouping the two tables' union.
    """
    for tier, blocks in reversed(list(enumerate(tiers))):
        both = blocks.unionByName(known, allowMissingColumns=True).groupBy("tree", "block")
        rows = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("n", "node", "path", "known")])
        for level in reversed(range(LEVELS)):
            run = F.col("node.run")
            hashes = lambda part: F.array_join(F.transform(part, lambda x: x["hash"]), "")
            step = lambda x, i: F.struct(
                x.alias("node"), hashes(F.slice(run, F.lit(1), i)).alias("left"), hashes(F.slice(run, i + 2, F.lit(FAN))).alias("right")
            )
            rows = rows.select("tree", "n", "path", "known", F.explode(F.transform(run, step)).alias("x"))
            longer = F.concat(F.array(F.struct("x.left", "x.right")), "path")
            rows = rows.select(
                "tree", "n", F.col("x.node").alias("node"), F.when(_shared(level), longer).otherwise(F.col("path")).alias("path"), "known"
            )
        known = rows.drop("n") if tier == 0 else rows.select("tree", F.col("node.item").alias("block"), "path", "known")
    return known


def merkle_manifest(rows: DataFrame, tree: str, order: str, leaf: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Hash rows into one tree for each value of ``tree``, and the trees' tops into one root.

    ``leaf`` is the column with each row's digest. Within a tree, leaves follow ``order``;
    while several nodes are left, every eight in a row become the digest of their joined
    hex digests, the last run even if it is shorter. The tops, by tree value (null first,
    then by bytes), are hashed together in the same way.

    Rows are never gathered beyond blocks of 4,096; larger trees have further tiers of
    blocks over the blocks' tops. A null order comes first; rows with equal order are
    leaves of their own, by digest. An empty table gives no rows.

    Returns ``tree`` and ``order`` under their own names, ``leaf``, the ``carry`` columns,
    ``path`` (an array of the siblings to the ``left`` and ``right`` at each level),
    ``subroot`` and ``root``.
    """
    item = F.struct(F.col(order).alias("order"), *[F.col(c).alias(f"carry{k}") for k, c in enumerate(carry)])
    leaves = rows.select(F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("hash"), item.alias("item"))
    node = F.struct("hash", "item").alias("node")
    ranked = rank_rows(leaves, ["order", "hash", "item"], "place", group_by=["tree"], size="n")
    tiers = _climb(ranked.select("tree", (F.col("place") - 1).alias("place"), "n", node))

    tops = tiers[-1].select(F.col("node.hash").alias("hash"), F.col("tree").alias("item"))
    ranked = rank_rows(tops, ["item"], "place", size="n")
    upper = _climb(ranked.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"), "n", node))
    steps = "array<struct<left:string,right:string>>"
    root = upper[-1].select("tree", "block", F.array().cast(steps).alias("path"), F.col("node.hash").alias("known"))
    trees = _descend(upper, root).select(
        F.col("node.item").alias("tree"),
        F.lit(0).cast("long").alias("block"),
        "path",
        F.struct(F.col("node.hash").alias("subroot"), F.col("known").alias("root")).alias("known"),
    )
    return _descend(tiers, trees).select(
        F.col("tree").alias(tree),
        F.col("node.item.order").alias(order),
        F.col("node.hash").alias("leaf"),
        *[F.col(f"node.item.carry{k}").alias(c) for k, c in enumerate(carry)],
        "path",
        "known.subroot",
        "known.root",
    )
