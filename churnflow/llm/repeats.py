"""Removal of long passages that repeat across documents, found by recompression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnflow.llm.columns import id_and_text, rows_of

# Most words that a run, then a pair, may span to get a name in each round.
ROUNDS = ((2, 4), (4, 8))
# A symbol next to a passage's edge may be named with words outside the passage. Each
# step moves that uncertainty inwards by at most one symbol: 2 + 2, then 4 + 4 words.
MARGIN = 12
PHRASE = 8  # fewest words of the symbols in a row that serve as a landmark
REACH = 11  # starts among which a window's landmark is chosen
SHORTEST = 2 * MARGIN + REACH + PHRASE + ROUNDS[-1][1] - 2
WORDS_AT_ONCE = 1 << 20
BYTES_PER_BUCKET = 8 << 20
CROWDED = 1 << 18  # different windows from which on a landmark's are dealt out
MOST_CROWDED = 1 << 21  # such landmarks at most, so that every task can know them

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def symbol_starts(words: np.ndarray) -> np.ndarray:
    """Where the symbols of the last round start in a sequence of word hashes.

    Every round first names runs of one symbol, then pairs of a symbol from one half of
    all names and one from the other. Names are hashes of what they stand for, so equal
    passages get equal names in every task without a shared dictionary.
    """
    names, starts = words, np.arange(len(words))
    for level, (run_words, pair_words) in enumerate(ROUNDS):
        sizes = np.diff(starts, append=len(words))
        heads = np.nonzero(np.concatenate(([True], names[1:] != names[:-1])))[0]
        lengths = np.diff(heads, append=len(names))
        named = (lengths > 1) & (lengths * sizes[heads] <= run_words)
        keep = np.repeat(~named, lengths)
        keep[heads] = True
        new = names.copy()
        new[heads[named]] = _mix(names[heads[named]] + lengths[named].astype(np.uint64) * _ODD)
        names, starts = new[keep], starts[keep]

        sizes = np.diff(starts, append=len(words))
        right = (_mix(names + np.uint64(level + 1)) >> np.uint64(40)) & np.uint64(1) == 1
        joined = np.nonzero(~right[:-1] & right[1:] & (sizes[:-1] + sizes[1:] <= pair_words))[0]
        new = names.copy()
        new[joined] = _mix(names[joined] * _ODD + names[joined + 1])
        keep = np.ones(len(names), bool)
        keep[joined + 1] = False
        names, starts = new[keep], starts[keep]
    return starts


def window_names(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words, the name of its landmark and a hash of all its words.

    The landmark is the least name among phrases of whole symbols inside the window,
    far enough from its edges, so equal windows always have equal landmarks.
    """
    n = len(words)
    powers = np.cumprod(np.full(n + 1, _ODD)) * _BACK
    backs = np.cumprod(np.full(n + 1, _BACK)) * _ODD
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers[:n], dtype=np.uint64)))
    starts = symbol_starts(words)
    ends = np.append(starts, n)[np.searchsorted(starts, starts + PHRASE)]
    least = np.full(n + REACH, np.iinfo(np.uint64).max, np.uint64)
    least[starts] = _mix((sums[ends] - sums[starts]) * backs[starts] + (ends - starts).astype(np.uint64))
    reach = 1
    while reach < REACH:
        step = min(reach, REACH - reach)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    at = np.arange(max(0, n - window + 1))
    return least[at + MARGIN], _mix((sums[at + window] - sums[at]) * backs[at])


def _spans(docs, firsts, *same) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of stretches of following windows of one document."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (firsts[1:] != firsts[:-1] + 1)
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    heads = np.nonzero(new)[0]
    return heads, np.diff(heads, append=len(docs))


def _later_copies(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their name with an entry of a smaller document."""
    order = np.argsort(names)
    heads = np.nonzero(np.concatenate(([True], names[order][1:] != names[order][:-1])))[0]
    first = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(heads, append=len(names)))
    later = np.empty(len(names), bool)
    later[order] = docs[order] > first
    return later


def _long_texts(batches, window: int):
    """Ids and words of documents with a window or more, about a million words at once."""
    for ids, texts in rows_of(batches, "doc_id", "text"):
        some, held, total = [], [], 0
        for doc_id, text in zip(ids, texts):
            words = text.encode("utf-8", "surrogatepass").split()
            if len(words) >= window:
                some.append(doc_id)
                held.append(words)
                total += len(words)
            if total >= WORDS_AT_ONCE:
                yield some, held
                some, held, total = [], [], 0
        if some:
            yield some, held


def _windows(ids: list[int], texts: list[list[bytes]], window: int) -> tuple[np.ndarray, ...]:
    """Document, place, landmark and name of every window, and whether a smaller document of these has it."""
    lengths = np.array([len(t) for t in texts])
    words = np.fromiter((xxh64_intdigest(w) for t in texts for w in t), np.uint64, lengths.sum())
    landmarks, names = window_names(words, window)
    ends = np.cumsum(lengths)
    first = np.concatenate([np.arange(e - n, e - window + 1) for e, n in zip(ends, lengths)])
    counts = lengths - window + 1
    owners, places = np.repeat(np.array(ids), counts), np.concatenate([np.arange(c) for c in counts])
    return owners, places, landmarks[first], names[first], _later_copies(names[first], owners)


def crowded_landmarks(rows: DataFrame, window: int, size: int, crowded: int = CROWDED) -> np.ndarray:
    """Landmarks of at least ``crowded`` windows, such as those in a phrase that many documents share.

    ``size`` is the number of bytes in all texts. A task leaves out landmarks that are
    rare among its windows. What it leaves out is in proportion to its words, so all
    tasks together leave out less than half of ``crowded`` and no such landmark is missed.
    """
    crowded = max(crowded, size // MOST_CROWDED)

    def count(batches):
        for ids, texts in _long_texts(batches, window):
            _, _, landmarks, _, later = _windows(ids, texts, window)
            found, windows = np.unique(landmarks[~later], return_counts=True)
            often = windows > sum(map(len, texts)) * crowded / size
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(windows[often])], ["landmark", "windows"]
            )

    counts = rows.mapInArrow(count, "landmark long, windows long").groupBy("landmark").agg(F.sum("windows").alias("windows"))
    found = counts.where(F.col("windows") >= crowded / 2).select("landmark").toArrow().column(0)
    return found.to_numpy().view(np.uint64)


def repeated_spans(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Stretches of words that also occur in a document with a smaller id.

    A window's landmark decides which task compares it, by a hash of all its words.
    Each task first settles repeats among its own documents and passes on only the
    smallest document's, so a passage in a third of all documents stays a small group.
    A short phrase in a third of all documents is the landmark of many different
    windows; those of a landmark with ``crowded`` or more are dealt out by their own hash.

    Returns ``doc_id, spans``; a span is ``first_word * 2**32 + number_of_words``.
    """
    if window < SHORTEST:
        raise ValueError(f"windows have at least {SHORTEST} words")
    rows = id_and_text(docs).where("doc_id is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BYTES_PER_BUCKET)

    often = crowded_landmarks(rows, window, size, crowded) if size else np.empty(0, np.uint64)

    def note(ids, texts):
        """Windows of some documents: those settled here, and the others by bucket."""
        owners, places, landmarks, names, later = _windows(ids, texts, window)
        heads, sizes = _spans(owners[later], places[later])
        if len(heads):
            yield -1 - int(ids[0]) % buckets, owners[later][heads], places[later][heads], sizes, None, None
        owners, places, landmarks, names = (x[~later] for x in (owners, places, landmarks, names))
        dealt_by = np.where(np.isin(landmarks, often), names, landmarks)
        heads, sizes = _spans(owners, places, landmarks, dealt_by)
        home = (dealt_by[heads] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        moved = np.argsort(np.repeat(home, sizes), kind="stable")
        names, heads, sizes, home = names[moved], heads[order], sizes[order], home[order]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        cuts = np.nonzero(np.concatenate(([True], home[1:] != home[:-1], [True])))[0]
        for a, b in zip(cuts, cuts[1:]):
            at = heads[a:b]
            yield int(home[a]), owners[at], places[at], sizes[a:b], landmarks[at], names[upto[a] : upto[b]]

    def scan(batches):
        for ids, texts in _long_texts(batches, window):
            yield _packed(note(ids, texts))

    def settle(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        owners, places, sizes = read("docs", np.int64), read("places", np.uint32), read("sizes", np.uint32)
        if table["bucket"][0].as_py() >= 0:
            names = np.zeros((int(sizes.sum()), 8), np.uint8)
            names[:, :6] = read("names", np.uint8).reshape(-1, 6)
            names = _mix(names.view("<u8").ravel() + np.repeat(read("landmarks", np.uint32), sizes) * _ODD)
            inner = np.arange(len(names)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            owners, places = np.repeat(owners, sizes), np.repeat(places, sizes) + inner
            later = _later_copies(names, owners)
            owners, places = owners[later], places[later]
            order = np.lexsort((places, owners))
            owners, places = owners[order], places[order]
            heads, sizes = _spans(owners, places)
            owners, places = owners[heads], places[heads]
        spans = places.astype(np.int64) << 32 | (sizes.astype(np.int64) + window - 1)
        return pa.table({"doc_id": pa.array(owners, pa.int64()), "span": pa.array(spans, pa.int64())})

    packed = "bucket long, docs binary, places binary, sizes binary, landmarks binary, names binary"
    found = rows.mapInArrow(scan, packed).groupBy("bucket").applyInArrow(settle, "doc_id long, span long")
    return found.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _packed(entries) -> pa.RecordBatch:
    columns = [[] for _ in range(6)]
    for bucket, docs, places, sizes, landmarks, names in entries:
        columns[0].append(bucket)
        columns[1].append(docs.astype(np.int64).tobytes())
        columns[2].append(places.astype(np.uint32).tobytes())
        columns[3].append(sizes.astype(np.uint32).tobytes())
        columns[4].append(b"" if landmarks is None else (landmarks >> np.uint64(32)).astype(np.uint32).tobytes())
        columns[5].append(b"" if names is None else names.view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        ["bucket", "docs", "places", "sizes", "landmarks", "names"],
    )


def without_repeats(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Documents without the words of any window that starts in a smaller document too.

    Words are what ASCII white space separates. Windows are judged on the documents as
    they come in. Null texts have no words; documents shorter than a window keep all
    theirs. Ids are unique, but a row may be repeated whole: copies of a row do not
    count as other documents. Rows without an id keep their words.

    Returns ``doc_id, n_words, n_removed, text`` (the kept words, one space between).
    """
    spans = repeated_spans(docs, window, crowded)

    def cut(batches):
        for ids, texts, found in rows_of(batches, "doc_id", "text", "spans"):
            rows = []
            for doc_id, text, some in zip(ids, texts, found):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept = words
                if some:
                    edges = np.array(some)
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, edges >> 32, 1)
                    np.add.at(change, (edges >> 32) + (edges & 0xFFFFFFFF), -1)
                    kept = [w for w, gone in zip(words, np.cumsum(change).tolist()) if not gone]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    joined = id_and_text(docs).join(spans, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
