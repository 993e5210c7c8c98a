"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tiktoken import Encoding
from tokenizers import Tokenizer

from churnflow.llm.columns import id_and_text, rows_of
from churnflow.llm.token_counts import byte_letters
from churnflow.session import materialize

CACHED_WORDS = 800_000
# How byte-level tokenizers cut a text into words, before any pieces are looked up.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SALTS = 256


class TextEncoder(dict):
    """Token ids of whole texts, as little-endian 32-bit bytes.

    A byte-level tokenizer never joins what stands before and after a space that a
    visible character follows, so texts are cut there, and the ids of each word with the
    space before it are remembered. New words go through ``tiktoken`` with the
    tokenizer's own vocabulary, which gives the same ids in a fraction of the time; very
    long ones and the first of a text go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        letters = byte_letters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(map(letters.__getitem__, w)): n for w, n in vocabulary if letters.keys() >= set(w) and len(w) < 1000}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {w: n for w, n in ranks.items() if w.decode("utf-8", "replace") not in special}
        self.fast = Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.marked = re.compile("|".join(map(re.escape, special))) if special else None
        self.uneven, self.cut = re.compile(r" \s"), re.compile(r" (?=\S)")

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        long = len(word) > 1000
        self[word] = data = self.slowly(" " + word) if long else array("I", self.fast.encode_ordinary(" " + word)).tobytes()
        return data

    def slowly(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.marked and self.marked.search(text):
            return self.slowly(text)
        uneven = text[-1] == " " or self.uneven.search(text)
        first, *words = self.cut.split(text) if uneven else text.split(" ")
        return (self.slowly(first) if first else b"") + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a Python worker, kept for its later tasks."""
    return TextEncoder(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Documents as token pieces of at most ``capacity``, each document closed by ``end_id``.

    Only longer documents are cut; all their pieces but the first are full. Returns
    ``doc_id, piece, start, length, ids_crc32`` and, if wanted, the token ``ids``.
    """

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = text_encoder(tokenizer_file), array("I", [end_id]).tobytes()
        for ids, texts in rows_of(batches, "doc_id", "text"):
            rows, kept = [], []
            for doc_id, data in zip(ids, map(encoder.encode, texts)):
                data += end
                if keep_ids:
                    kept.append(data)
                n = len(data) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(data[4 * a : 4 * b])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if keep_ids:
                ends = np.cumsum([0, *columns[3].to_pylist()], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(kept), np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return id_and_text(docs).mapInArrow(run, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Fill bins of ``capacity`` with items, given how many there are of each length.

    Lengths over a third of the capacity fit at most twice in a bin: from the longest
    down, each takes the longest partner that still fits. The others, longest first,
    go where they leave the smallest gap; new bins open when no gap is left.

    Bins filled alike are kept as one entry, so the work depends on the number of
    different lengths and not on the number of items. Returns runs of places ``(length,
    first_rank, ranks, first_bin, bins, offset)``: the item of that length with rank
    ``first_rank + r`` goes to bin ``first_bin + r % bins`` at ``offset + r // bins *
    length``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    taken = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first bin, number of bins
    bins = 0

    def put(length: int, items: int, first: int, among: int, offset: int) -> None:
        places.append((length, taken[length], items, first, among, offset))
        taken[length] += items
        left[length] -= items

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        top = large[-1]
        k = bisect_left(large, capacity - top + 1) - 1
        if k >= 0 and large[k] == top and left[top] == 1:
            k -= 1
        partner = large[k] if k >= 0 else None
        if partner is None:
            among = left[top]
            put(top, among, bins, among, 0)
        elif partner == top:
            among = left[top] // 2
            put(top, 2 * among, bins, among, 0)
        else:
            among = min(left[top], left[partner])
            put(top, among, bins, among, 0)
            put(partner, among, bins, among, top)
        if gap := capacity - top - (partner or 0):
            insort(gaps, (gap, bins, among))
        bins += among
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            gap, first, among = gaps.pop(at) if at < len(gaps) else (capacity, bins, -1)
            fits = gap // length
            if among < 0:
                among = -(-left[length] // fits)
                bins += among
            full = min(among, left[length] // fits)
            if full:
                put(length, full * fits, first, full, capacity - gap)
                if gap - fits * length:
                    insort(gaps, (gap - fits * length, first, full))
            if full < among and left[length]:
                some = left[length]
                put(length, some, first + full, 1, capacity - gap)
                insort(gaps, (gap - some * length, first + full, 1))
                full += 1
            if full < among:
                insort(gaps, (gap, first + full, among - full))
    return places


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence and a place in it, in as few sequences as it can.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); further
    columns are kept. Only the counts per length, at most ``capacity`` numbers, reach
    the driver. Pieces get their rank among those of equal length from counts per salt,
    so a length that most pieces share is still ranked in parts. Adds ``sequence_id``
    and ``offset``; places in a sequence follow on without gaps.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_bins(counts, capacity),
        "length long, first_rank long, ranks long, first_bin long, bins long, at long",
    )
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    rank = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length")
        .where((rank >= 0) & (rank < F.col("ranks")))
        .select(
            *pieces.columns,
            (F.col("first_bin") + rank % F.col("bins")).alias("sequence_id"),
            (F.col("at") + F.floor(rank / F.col("bins")) * F.col("length")).cast("long").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` tokens.

    Null and empty texts are one end token. Repeated rows are packed each on its own;
    an empty table gives an empty result. Returns ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``; with ``keep_ids`` also ``ids``, the piece's tokens.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity, end_id, keep_ids))
    return pack(docs.sparkSession, pieces, capacity)
