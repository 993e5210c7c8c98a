"""Removal of long byte strings that occur more than once, found with suffix arrays."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_128_digest

from churnflow.llm.columns import rows_of

LANDMARK = 48  # bytes of a landmark
BYTES_AT_ONCE = 1 << 19
NAME_BITS = 21  # three names of a triple fit one 64-bit number
PIECES_PER_LANDMARK = 2_000  # landmarks in more kinds of pieces are settled window by window

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = np.uint64((1 << 32) - 1)


def suffix_array(names: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by a difference cover modulo 3.

    Takes fewer than 2**21 numbers from 1 on. Suffixes that do not start at a multiple of
    three are sorted by their first three names; equal triples get equal names, and the
    suffixes of those names are sorted in the same way. The others follow from their first
    name and the suffix behind it, and both orders are merged.
    """
    n = len(names)
    if n < 2:
        return np.arange(n)
    s = np.concatenate((names, np.zeros(3, names.dtype))).astype(np.uint64)
    bits = np.uint64(NAME_BITS)
    sampled = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triples = ((s[sampled] << bits | s[sampled + 1]) << bits) | s[np.minimum(sampled + 2, n + 2)]
    order = np.argsort(triples)
    new = np.ones(len(order), np.int64)
    new[1:] = triples[order][1:] != triples[order][:-1]
    named = np.empty(len(order), np.int64)
    named[order] = np.cumsum(new)
    if not new.all():
        order = suffix_array(named)
    first = sampled[order]
    rank = np.zeros(n + 3, np.uint64)
    rank[first] = np.arange(1, len(first) + 1, dtype=np.uint64)
    first = first[first < n]

    behind_one = lambda i: s[i] << bits | rank[i + 1]
    behind_two = lambda i: (s[i] << bits | s[i + 1]) << bits | rank[i + 2]
    others = np.arange(0, n, 3)
    others = others[np.argsort(behind_one(others))]
    ones, twos = first[first % 3 == 1], first[first % 3 == 2]
    at = np.arange(len(others)) + np.searchsorted(behind_one(ones), behind_one(others))
    at += np.searchsorted(behind_two(twos), behind_two(others))
    merged = np.empty(n, np.int64)
    rest = np.ones(n, bool)
    rest[at] = False
    merged[at], merged[rest] = others, first
    return merged


def _equal_neighbours(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each start but the last has the same next bytes as the start after it."""
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = np.ascontiguousarray(eights).view("<u8").ravel()
    left, right = starts[:-1], starts[1:]
    same = np.arange(len(left))
    for offset in [*range(0, length - 8, 8), length - 8]:
        same = same[words[left[same] + offset] == words[right[same] + offset]]
    found = np.zeros(len(left), bool)
    found[same] = True
    return found


def _runs(data: np.ndarray, lengths: np.ndarray, window: int):
    """Windows of some texts, in runs that share a landmark.

    A window's landmark is the least of the hashes of all 48-byte strings in it, so equal
    windows have equal landmarks. Returns for each run its text, first byte in the text,
    number of windows, landmark and a hash of all its bytes.
    """
    n = len(data)
    powers = np.full(n + 1, _ODD)
    powers[0] = 1
    backs = np.full(n + 1, _BACK)
    backs[0] = 1
    powers, backs = np.cumprod(powers), np.cumprod(backs)
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[:n], dtype=np.uint64)))
    hashes = (sums[LANDMARK:] - sums[:-LANDMARK]) * backs[: n + 1 - LANDMARK]
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    reach, whole = 1, window - LANDMARK + 1
    while reach < whole:
        step = min(reach, whole - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    ends = np.cumsum(lengths)
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, (ends - lengths)[lengths >= window], 1)
    np.add.at(inside, (ends - window + 1)[lengths >= window], -1)
    at = np.nonzero(np.cumsum(inside))[0]
    marks = (least[at] & _PLACE).astype(np.int64)
    heads = np.nonzero(np.concatenate(([True], marks[1:] != marks[:-1])))[0]
    counts = np.diff(heads, append=len(at))
    first = at[heads]
    text = np.searchsorted(ends, first, side="right")
    kind = (sums[first + counts + window - 1] - sums[first]) * backs[first]
    return text, first - (ends - lengths)[text], counts, hashes[marks[heads]].view(np.int64), kind.view(np.int64)


def _find_runs(window: int):
    def chunk(keys, texts):
        data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
        text, first, counts, marks, kinds = _runs(data, np.array([len(t) for t in texts]), window)
        columns = [pa.array(keys, pa.binary()).take(pa.array(text)), pa.array(first, pa.int32()), pa.array(counts, pa.int32())]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(marks), pa.array(kinds)], ["key", "first", "windows", "mark", "kind"]
        )

    def scan(batches):
        for keys, texts in rows_of(batches, "key", "text"):
            some, held, total = [], [], 0
            for key, text in zip(keys, texts):
                if len(text) >= window:
                    some.append(key)
                    held.append(text)
                    total += len(text)
                if total >= BYTES_AT_ONCE:
                    yield chunk(some, held)
                    some, held, total = [], [], 0
            if some:
                yield chunk(some, held)

    return scan


def _cut_pieces(window: int):
    """Text of every run with a shared landmark; equal pieces of a batch are sent once."""

    def cut(batches):
        for keys, texts, runs in rows_of(batches, "key", "text", "runs"):
            owners = defaultdict(list)
            for key, text, some in zip(keys, texts, runs):
                for run in some:
                    first, windows = run["first"], run["windows"]
                    if run["kinds"] <= PIECES_PER_LANDMARK:
                        owners[run["mark"], text[first : first + windows + window - 1]].append((key, first))
                        continue
                    for at in range(first, first + windows):
                        name = xxh3_128_digest(text[at : at + window])
                        owners[int.from_bytes(name[:8], "little", signed=True), name].append((key, at))
            marks, pieces = zip(*owners) if owners else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(marks, pa.int64()),
                    pa.array(pieces, pa.binary()),
                    pa.array([b"".join(k for k, _ in o) for o in owners.values()], pa.binary()),
                    pa.array([np.array([f for _, f in o], np.int32).tobytes() for o in owners.values()], pa.binary()),
                ],
                ["mark", "piece", "keys", "firsts"],
            )

    return cut


def _settle(window: int):
    """Repeated windows among pieces that come sorted by landmark."""

    def repeats(pieces: dict) -> pa.RecordBatch:
        whole = [p for p in pieces if len(p) >= window]
        data = np.frombuffer(b"".join(whole), np.uint8)
        sizes = np.array([len(p) for p in whole], np.int64)
        weights = np.array([sum(len(f) for _, f in pieces[p]) // 4 for p in whole], np.int64)
        piece = np.repeat(np.arange(len(whole)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
        order = suffix_array(data.astype(np.int64) + 1)
        order = order[left[order] >= window]
        found = []
        if len(order):
            new = np.concatenate(([True], ~_equal_neighbours(data, order, window)))
            heads = np.nonzero(new)[0]
            total = np.add.reduceat(weights[piece[order]], heads)
            again = np.sort(order[np.repeat(total > 1, np.diff(heads, append=len(order)))])
            if len(again):
                cut = np.concatenate(([True], (np.diff(again) > 1) | (np.diff(piece[again]) > 0)))
                starts = np.nonzero(cut)[0]
                counts = np.diff(starts, append=len(again))
                owner = piece[again[starts]]
                offsets = again[starts] - (np.cumsum(sizes) - sizes)[owner]
                found = [(whole[p], o, c) for p, o, c in zip(owner.tolist(), offsets.tolist(), counts.tolist())]
        found += [(p, 0, 1) for p in pieces if len(p) < window and sum(len(f) for _, f in pieces[p]) > 4]
        keys, firsts, counts = [], [], []
        for p, offset, count in found:
            for owners, places in pieces[p]:
                k = len(places) // 4
                keys += [owners[16 * i : 16 * i + 16] for i in range(k)]
                firsts.append(np.frombuffer(places, np.int32) + offset)
                counts += [count + window - 1] * k
        firsts = np.concatenate(firsts) if firsts else np.array([], np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(firsts, pa.int32()), pa.array(counts, pa.int32())], ["key", "first", "length"]
        )

    def settle(batches):
        pieces, total, last = defaultdict(list), 0, None
        for marks, texts, keys, firsts in rows_of(batches, "mark", "piece", "keys", "firsts"):
            for mark, piece, owners, places in zip(marks, texts, keys, firsts):
                if mark != last and total >= BYTES_AT_ONCE:
                    yield repeats(pieces)
                    pieces, total = defaultdict(list), 0
                last = mark
                if piece not in pieces:
                    total += len(piece)
                pieces[piece].append((owners, places))
        if pieces:
            yield repeats(pieces)

    return settle


def _remove(window: int, id_type: pa.DataType):
    def remove(batches):
        for ids, texts, sizes, spans in rows_of(batches, "doc_id", "text", "size", "spans"):
            rows = []
            for doc_id, text, size, some in zip(ids, texts, sizes, spans):
                if text is None:  # every byte is in another copy too
                    rows.append((doc_id, size, size, 1, b""))
                    continue
                kept, upto, removed = [], 0, 0
                for span in sorted(some or [], key=lambda x: x["first"]):
                    if span["first"] > upto or not removed:
                        kept.append(text[upto : span["first"]])
                        removed += 1
                    upto = max(upto, span["first"] + span["length"])
                kept = b"".join([*kept, text[upto:]])
                rows.append((doc_id, size, size - len(kept), removed, kept))
            types = (id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return remove


def _text_key(text: Column) -> Column:
    return F.coalesce(F.substring(F.unhex(F.sha2(text, 256)), 1, 16), F.lit(b""))


def without_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Documents without any byte of a ``window``-byte string that starts anywhere else too.

    Texts are taken as UTF-8 bytes; a string may repeat in another document or in the same
    one. Strings are judged on the documents as they come in, so no copy is left. Null
    texts are empty. Equal texts are compared once, as one text with several copies; this
    also covers repeated rows and rows without an id.

    Windows meet by the landmarks they hold. Only runs of windows whose landmark occurs
    elsewhere are sent on; a suffix array of each landmark's pieces, built over a difference
    cover, puts equal windows next to each other, and neighbours are compared byte by byte.
    Windows of landmarks with very many kinds of surroundings, such as a common phrase, are
    dealt out one by one under a 128-bit hash instead, so no task holds them all.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed stretches) and ``kept`` (the
    remaining bytes, which may end or begin inside a character).
    """
    if window < 2 * LANDMARK:
        raise ValueError(f"windows have at least {2 * LANDMARK} bytes")
    # Every later step takes all columns of the distinct texts, so that they are shuffled once.
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("key", _text_key(F.col("text")))
    texts = rows.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))

    runs = texts.mapInArrow(_find_runs(window), "key binary, first int, windows int, mark long, kind long")
    kinds = runs.groupBy("mark", "kind").agg(F.count("*").alias("n"))
    marks = kinds.groupBy("mark").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where("n > 1")
    shared = runs.drop("kind").join(marks.select("mark", "kinds"), "mark")
    shared = shared.groupBy("key").agg(F.collect_list(F.struct("first", "windows", "mark", "kinds")).alias("runs"))

    pieces = texts.join(shared, "key").mapInArrow(
        _cut_pieces(window), "mark long, piece binary, keys binary, firsts binary"
    )
    spans = pieces.repartition("mark").sortWithinPartitions("mark").mapInArrow(
        _settle(window), "key binary, first int, length int"
    )
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("first", "length")).alias("spans"))

    found = rows.select("doc_id", "key").join(texts, "key").join(spans, "key", "left")
    size = F.octet_length("text").cast("long")
    unique = F.when((F.col("copies") == 1) | (size < window), F.col("text"))
    ids = docs.schema["doc_id"].dataType
    return found.select("doc_id", unique.alias("text"), size.alias("size"), "spans").mapInArrow(
        _remove(window, to_arrow_type(ids)),
        f"doc_id {ids.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary",
    )
