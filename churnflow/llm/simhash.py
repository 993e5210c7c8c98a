"""Near-duplicate detection by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnflow.llm.columns import id_and_text, rows_of
from churnflow.llm.components import connected_components
from churnflow.session import materialize

HASH_SEED = 42
SLICE = 1 << 18  # shingles whose bits are counted at a time
CELL = 8192  # fingerprints of one key that are compared in one piece
TILE = 512
OFTEN = 10_000  # a fingerprint is frequent if more than one document in so many has it
COMPARISONS_PER_KEY = 1000  # comparisons that take as long as shuffling one key


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles of a text, ASCII letters in lower case.

    Shingles count as often as they occur. A text with fewer words than a shingle is
    one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - words_per_shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        pieces = [joined[a:b] for a, b in zip(starts[at : at + SLICE], ends[at : at + SLICE])]
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(HASH_SEED)), np.dtype(">u8"), len(pieces))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every document."""

    def run(batches):
        for ids, texts in rows_of(batches, "doc_id", "text"):
            fps = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(fps)], ["doc_id", "fp"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fp long")


def close_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints (uint64) at most ``radius`` bits apart.

    Tiles of fingerprints in order of their number of set bits are compared whole by
    exclusive-or; tiles whose numbers differ by more than the radius are skipped. Each
    connected group comes back as links to one of its members, not as all its pairs.
    """
    order = np.argsort(np.bitwise_count(fps), kind="stable")
    fps, ones = fps[order], np.bitwise_count(fps[order]).astype(np.int64)
    group = np.arange(len(fps))
    for at in range(0, len(fps), TILE):
        tile = fps[at : at + TILE]
        last = np.searchsorted(ones, ones[min(at + TILE, len(fps)) - 1] + radius, side="right")
        for to in range(at, last, 8 * TILE):
            near = np.bitwise_count(tile[:, None] ^ fps[None, to : min(to + 8 * TILE, last)]) <= radius
            i, j = np.nonzero(near)
            i, j = i + at, j + to
            keep = group[i] != group[j]
            i, j = i[keep], j[keep]
            while len(i):
                low = np.minimum(group[i], group[j])
                np.minimum.at(group, group[i], low)
                np.minimum.at(group, group[j], low)
                while not np.array_equal(up := group[group], group):
                    group = up
                keep = group[i] != group[j]
                i, j = i[keep], j[keep]
    linked = np.nonzero(group != np.arange(len(fps)))[0]
    return order[linked], order[group[linked]]


def spare_blocks(fingerprints: int, radius: int) -> int:
    """How many blocks of bits should agree, for the least work over so many fingerprints.

    Long keys leave few fingerprints to compare with each, but there are more of them.
    """

    def work(spare: int) -> float:
        met = fingerprints / 2 ** (64 * spare / (radius + spare))
        return comb(radius + spare, spare) * (COMPARISONS_PER_KEY + met)

    return min(range(1, 6), key=work)


def block_masks(radius: int, spare: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``spare`` of ``radius + spare`` blocks."""
    cuts = [round(64 * i / (radius + spare)) for i in range(radius + spare + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (m >> 63 << 64) for m in map(sum, combinations(blocks, spare))]


def simhash_groups(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4, spare: int | None = None) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``radius`` bits apart.

    Documents with equal fingerprints count as one. Two fingerprints within the radius
    agree on at least ``spare`` of ``radius + spare`` blocks of bits, so only fingerprints
    that share so many blocks are brought together, and every link is found. The more
    documents there are, the more blocks must agree. Blocks that very many share are
    dealt out in pairs of parts.

    Returns one row per document: ``doc_id``, ``fp`` (long) and ``component_id``, the
    smallest id reachable over links, its own included. Rows without an id are left
    out; null and empty texts share fingerprint 0; repeated rows stay repeated.
    """
    marked = materialize(fingerprints(docs.where(F.col("doc_id").isNotNull()), words_per_shingle))
    total = marked.count()
    members = marked.groupBy("fp").agg(F.min("doc_id").alias("node"), (F.count("*") * OFTEN > total).alias("often"))
    masks = block_masks(radius, spare or spare_blocks(total, radius))
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)])
    keyed = members.select("node", "fp", F.explode(blocks).alias("key")).select("key.*", "node", "fp")
    sizes = keyed.groupBy("block", "value").agg(F.ceil(F.count("*") / F.lit(CELL)).cast("int").alias("parts"))
    keyed = keyed.join(sizes, ["block", "value"]).withColumn("part", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cells = keyed.select("block", "value", "part", "node", "fp", other).groupBy(
        "block", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    cells = cells.agg(F.collect_list("node").alias("nodes"), F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    def compare(batches):
        for batch in batches:
            nodes, fps = batch.column(0), batch.column(1)
            ends = nodes.offsets.to_numpy()
            nodes, fps = nodes.values.to_numpy(), fps.values.to_numpy().view(np.uint64)
            found = [(a + i, a + j) for a, b in zip(ends, ends[1:]) for i, j in [close_links(fps[a:b], radius)] if len(i)]
            a, b = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    links = cells.select("nodes", "fps").mapInArrow(compare, "a long, b long")
    groups = connected_components(links)
    members = members.join(groups, members["node"] == groups["node"], "left").select(
        "fp", "often", F.coalesce("component", members["node"]).alias("component_id")
    )
    # Fewer than OFTEN fingerprints are that frequent; the many rows of each stay where they are.
    often, others = F.broadcast(members.where("often")), members.where("not often")
    found = marked.join(often, "fp").unionByName(marked.join(often, "fp", "left_anti").join(others, "fp"))
    return found.select("doc_id", "fp", "component_id")
