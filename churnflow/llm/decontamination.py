"""Benchmark passages in a corpus, found by latent semantic retrieval."""

from __future__ import annotations

import string
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.columns import id_and_text, rows_of
from churnflow.session import materialize

SIGNS_TO_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
ITEMS_AT_ONCE = 10_000  # benchmark items that are searched for in one pass over the documents
SPANS = (16, 24, 32, 48, 64)  # words of the passages that are compared, a quarter of a passage apart
FIT_SPAN = 32  # words of the passages that the topics are fitted on
TOPICS = 96
PASSAGES_AT_ONCE = 256  # of one text, whose words are summed together
COMMON_WORDS = 128  # of the vocabulary, that are counted in a dense matrix
WORDS_AT_ONCE = 256  # of the vocabulary, whose vectors are summed in one piece
LEAST_COSINE = 0.3  # between a passage and an item, to be checked word by word
LEAST_HELD = 0.42  # of an item's topics that such a passage must hold
PRODUCTS_AT_ONCE = 1 << 20
TEXT_AT_ONCE = 1 << 13  # words of short texts that are searched together
LEAST_SHARE = 0.6  # of an item's words that a paraphrase keeps in order
ANSWER_WORDS = 6  # a benchmark item's answer is what it ends with


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(SIGNS_TO_SPACES).split()


Item = tuple[int, list[bytes]]  # id and words


class Vocabulary:
    """The words of all benchmark items, with inverse document frequencies."""

    def __init__(self, items: list[Item]):
        self.place = {w: k for k, w in enumerate(sorted({w for _, words in items for w in words}))}
        self.weights = np.ones(len(self.place), np.float32)

    def weigh(self, seen: np.ndarray, documents: int) -> None:
        """Words in all documents keep some weight: a leak that is everywhere has only such words."""
        self.weights = (np.log((documents + 1) / (seen + 1)) + 1).astype(np.float32)

    def known(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and in the vocabulary of the known words."""
        places = np.fromiter(map(self.place.get, words, (-1,) * len(words)), np.int32, len(words))
        at = np.nonzero(places >= 0)[0]
        return at, places[at]


def lcs_length(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit per word of ``a``."""
    masks: dict[bytes, int] = {}
    for k, w in enumerate(a):
        masks[w] = masks.get(w, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & masks.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def is_leak(item: list[bytes], passage: list[bytes]) -> tuple[bool, float]:
    """Whether a passage gives an item away, and the share of its words found in order.

    Four fifths of the words in order are enough. A looser paraphrase, of three fifths,
    must also hold half of the item's answer. Items under eight words must stand there
    word for word.
    """
    share = lcs_length(item, passage) / len(item)
    if len(item) < 8:
        return b" %b " % b" ".join(item) in b" %b " % b" ".join(passage), share
    answer = item[-ANSWER_WORDS:]
    return share >= 0.8 or share >= LEAST_SHARE and lcs_length(answer, passage) >= len(answer) / 2, share


def texts_together(texts: list[str | None]):
    """Places and words of texts, several short ones together."""
    some, total = [], 0
    for k, text in enumerate(texts):
        some.append((k, words_of(text)))
        total += len(some[-1][1])
        if total >= TEXT_AT_ONCE:
            yield some
            some, total = [], 0
    if some:
        yield some


def known_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document, its known words in order and where its passages begin among them, stored."""

    def run(batches):
        for (texts,) in rows_of(batches, "text"):
            places, starts = [], []
            for some in texts_together(texts):
                at, known = vocabulary.known([w for _, words in some for w in words])
                ends = np.cumsum([0] + [len(words) for _, words in some])
                cuts = np.searchsorted(at, ends)
                owners = np.repeat(np.arange(len(some)), np.diff(cuts))
                passages = (at - ends[owners]) // FIT_SPAN
                first = np.flatnonzero((np.diff(passages, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
                inside = (first - cuts[owners[first]]).astype(np.int32)
                places += [known[a:b].tobytes() for a, b in pairwise(cuts.tolist())]
                starts += [inside[a:b].tobytes() for a, b in pairwise(np.searchsorted(first, cuts).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in (places, starts)], ["places", "starts"])

    return materialize(docs.select("text").mapInArrow(run, "places binary, starts binary"))


def count_documents(texts: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """In how many documents each of ``size`` known words occurs, and how many documents
    and passages there are."""

    def run(batches):
        seen = np.zeros(size + 2, np.int64)
        for places, starts in rows_of(batches, "places", "starts"):
            for some in places:
                seen[np.unique(np.frombuffer(some, np.int32))] += 1
            seen[size:] += len(places), sum(map(len, starts)) // 4
        at = np.nonzero(seen)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["place", "n"])

    counts = np.zeros(size + 2, np.int64)
    for r in texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[r["place"]] = r["n"]
    return counts[:size], int(counts[size]), int(counts[size + 1])


def joined_passages(texts):
    """Known words and passage starts of texts, several short ones together, long ones in parts."""
    some, cuts, total = [], [], 0
    for places, starts in texts:
        for k in range(0, len(starts), PASSAGES_AT_ONCE):
            end = starts[k + PASSAGES_AT_ONCE] if k + PASSAGES_AT_ONCE < len(starts) else len(places)
            some.append(places[starts[k] : end])
            cuts.append(starts[k : k + PASSAGES_AT_ONCE] - starts[k] + total)
            total += len(some[-1])
            if total >= TEXT_AT_ONCE:
                yield np.concatenate(some), np.concatenate(cuts)
                some, cuts, total = [], [], 0
    if total:
        yield np.concatenate(some), np.concatenate(cuts)


def product(texts, weights: np.ndarray, thin: np.ndarray) -> np.ndarray:
    """Some passages' part of the matrix's transpose times the matrix times a thin one.

    Rows of the matrix are passages of length one. The most common words, which make up most
    of every text, are counted in a small dense matrix; the others are summed one by one.
    """
    total, weighted = np.zeros_like(thin), thin * weights[:, None]
    common = np.argsort(weights, kind="stable")[:COMMON_WORDS]  # the least weights
    rank = np.full(len(weights), -1)
    rank[common] = np.arange(len(common))
    for places, starts in joined_passages(texts):
        owners = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(places)))
        ranks = rank[places]
        often = ranks >= 0
        counts = np.bincount(owners[often] * len(common) + ranks[often], minlength=len(starts) * len(common))
        counts = counts.reshape(len(starts), -1).astype(np.float32)
        rare, rare_owners = places[~often], owners[~often]
        cuts = np.searchsorted(rare_owners, np.arange(len(starts) + 1))
        sums = running_sums(weighted, rare)
        passages = counts @ weighted[common] + (sums[cuts[1:]] - sums[cuts[:-1]])
        passages /= np.add.reduceat(weights[places] ** 2, starts)[:, None]
        total[common] += (counts.T @ passages) * weights[common, None]
        order = np.argsort(rare, kind="stable")
        first = np.flatnonzero(np.diff(rare[order], prepend=-1))
        sums = running_sums(passages, rare_owners[order])
        found = rare[order[first]]
        total[found] += (sums[np.append(first[1:], len(rare))] - sums[first]) * weights[found, None]
    return total


def fit_topics(texts: DataFrame, passages: int, vocabulary: Vocabulary, items: list[Item], rounds: int = 2, seed: int = 3) -> np.ndarray:
    """Main directions of the passages' weighted word counts, by a randomised SVD.

    The passages of all documents, and the benchmark's own items, are the rows of a matrix
    that stays spread over tasks; all items together count as much as all passages. Each
    round multiplies the matrix and its transpose with a thin random matrix. Tasks sum the
    partial products by blocks of words, so the driver receives one vector per word,
    whatever the number of tasks, and makes them orthogonal. Returns a vector per word, its
    weight included.
    """
    weights = vocabulary.weights
    known = [(vocabulary.known(words)[1], np.zeros(1, np.int32)) for _, words in items]
    basis = np.random.default_rng(seed).normal(size=(len(weights), TOPICS + 8)).astype(np.float32)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.float32).astype(np.float64) for part in table["part"])
        return pa.table({"first": table["first"][:1], "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for _ in range(rounds):
        thin = texts.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches, thin=thin):
            numbers = lambda part: np.frombuffer(part, np.int32)
            stored = ((numbers(p), numbers(s)) for columns in rows_of(batches, "places", "starts") for p, s in zip(*columns))
            total = product(stored, weights, thin.value)
            for at in range(0, len(total), WORDS_AT_ONCE):
                part = total[at : at + WORDS_AT_ONCE].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part], pa.binary())], ["first", "part"])

        total = product(known, weights, basis) / max(1, len(items))
        parts = texts.mapInArrow(multiply, "first long, part binary").groupBy("first").applyInArrow(add, "first long, part binary")
        for r in parts.toLocalIterator():
            part = np.frombuffer(r["part"], np.float32).reshape(-1, basis.shape[1])
            total[r["first"] : r["first"] + len(part)] += part / max(1, passages)
        basis = np.linalg.qr(total)[0].astype(np.float32)
        thin.unpersist()
    return basis[:, :TOPICS] * weights[:, None]


def running_sums(vectors: np.ndarray, places: np.ndarray, block: int = 16) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... of the vectors at ``places``, added up block by block."""
    sums = np.zeros((-(-len(places) // block) * block + 1, vectors.shape[1]), np.float32)
    np.take(vectors, places, axis=0, out=sums[1 : len(places) + 1], mode="clip")
    blocks = sums[1:].reshape(-1, block, vectors.shape[1])
    for k in range(1, block):
        blocks[:, k] += blocks[:, k - 1]
    blocks[1:] += np.cumsum(blocks[:-1, -1], axis=0)[:, None]
    return sums


def parts_of(length: int) -> list[int]:
    """Where the parts of an item start: one part, or as many of the longest span as cover it."""
    return [*range(0, length - SPANS[-1], SPANS[-1]), max(0, length - SPANS[-1])]


class ItemSearch:
    """Compares the passages of texts with benchmark items.

    Items longer than the longest span are searched for by each of their parts, and
    checked as a whole where one part is found.
    """

    def __init__(self, items: list[Item], vocabulary: Vocabulary, topics: np.ndarray):
        self.items, self.vocabulary, self.topics = items, vocabulary, topics
        self.wanted = np.concatenate([vocabulary.known(words)[1] for _, words in items]).astype(np.int64)
        self.ends = np.cumsum([len(words) for _, words in items])
        self.begins = np.append(0, self.ends[:-1])
        self.parts = np.array([(i, at) for i, (_, words) in enumerate(items) for at in parts_of(len(words))])
        pieces = [items[i][1][at : at + SPANS[-1]] for i, at in self.parts.tolist()]
        vectors = np.stack([topics[vocabulary.known(words)[1]].sum(axis=0) for words in pieces])
        lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        sizes = np.array([min(s for s in SPANS if s >= len(words)) for words in pieces])
        self.groups = []
        for span in SPANS:
            if len(parts := np.nonzero(sizes == span)[0]):
                units = (vectors[parts] / lengths[parts, None]).T.astype(np.float32)
                self.groups.append((span, parts, units, lengths[parts]))

    @staticmethod
    def _close(sums: np.ndarray, first: np.ndarray, last: np.ndarray, units: np.ndarray, lengths: np.ndarray):
        """Passage, item and cosine, for each passage whose topics are close to an item's.

        A passage of few known words can point the way of an item and yet hold little of
        it, so it must also hold a share of the item's topics.
        """
        step = max(1, PRODUCTS_AT_ONCE // len(lengths))
        held = (LEAST_HELD * lengths).astype(np.float32)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for at in range(0, len(first), step):
            vectors = sums[last[at : at + step]] - sums[first[at : at + step]]
            products = vectors @ units
            close = np.flatnonzero(products >= held)
            rows, columns = np.divmod(close, len(lengths))
            own = np.sqrt(np.einsum("ij,ij->i", vectors[rows], vectors[rows]))
            cosines = products.ravel()[close] / np.maximum(own, 1e-9)
            near = cosines >= LEAST_COSINE
            found.append((rows[near] + at, columns[near], cosines[near]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def leaks(self, texts: list[str | None]):
        """Place of the text, item id, cosine and overlap for each item that a text gives away."""
        for some in texts_together(texts):
            yield from self._search(some)

    def _held(self, known: np.ndarray, items: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How many words of each item stand anywhere among the known words from ``first`` to ``last``.

        ``known`` has the words' places in the vocabulary. Sorted by word and then by place in the
        text, it shows the next place of a word by one search.
        """
        size = len(known) + 1
        order = np.sort(known.astype(np.int64) * size + np.arange(len(known)))
        order = np.append(order, np.iinfo(np.int64).max)
        lengths = self.ends[items] - self.begins[items]
        cuts = np.cumsum(lengths) - lengths
        words = self.wanted[np.arange(lengths.sum()) + np.repeat(self.begins[items] - cuts, lengths)] * size
        there = order[np.searchsorted(order, words + np.repeat(first, lengths))] < words + np.repeat(last, lengths)
        return np.add.reduceat(there, cuts, dtype=np.int64)

    def _search(self, texts: list[tuple[int, list[bytes]]]):
        at, places = self.vocabulary.known([w for _, words in texts for w in words])
        if not len(at):
            return
        sums = running_sums(self.topics, places)
        sizes = np.array([len(words) for _, words in texts])
        ends = np.cumsum(sizes)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for span, parts, units, lengths in self.groups:
            step = span // 4
            counts = -(-np.maximum(1, sizes - span // 2) // step)
            owners = np.repeat(np.arange(len(texts)), counts)
            starts = (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
            begins = starts + (ends - sizes)[owners]
            first, last = np.searchsorted(at, begins), np.searchsorted(at, np.minimum(begins + span, ends[owners]))
            rows, columns, cosines = self._close(sums, first, last, units, lengths)
            if not len(rows):
                continue
            owners, starts, (items, before) = owners[rows], starts[rows], self.parts[parts[columns]].T
            wanted = self.ends[items] - self.begins[items]
            after = np.maximum(span, wanted - before)
            # half a span more on both sides, and a quarter for words put in between
            low = np.maximum(0, starts - before * 5 // 4 - span // 2)
            high = np.minimum(starts + after + (after - span) // 4 + span // 2, sizes[owners])
            begins = (ends - sizes)[owners]
            held = self._held(places, items, np.searchsorted(at, begins + low), np.searchsorted(at, begins + high))
            enough = held >= LEAST_SHARE * wanted
            for text, item, start, end, cosine in zip(*(c[enough].tolist() for c in (owners, items, low, high, cosines))):
                leak, share = is_leak(self.items[item][1], texts[text][1][start:end])
                if leak:
                    best[text, item] = max(best.get((text, item), (0.0, 0.0)), (share, cosine))
        for (text, item), (share, cosine) in best.items():
            yield texts[text][0], self.items[item][0], cosine, share


def search_items(docs: DataFrame, items: list[Item], vocabulary: Vocabulary, topics: np.ndarray) -> DataFrame:
    """Passages of every whole text close to an item, checked word by word."""

    def run(batches):
        search = ItemSearch(items, vocabulary, topics)
        for ids, texts in rows_of(batches, "doc_id", "text"):
            rows = [(ids[k], *found) for k, *found in search.leaks(texts)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["doc_id", "item_id", "cosine", "overlap"],
            )

    return docs.mapInArrow(run, "doc_id long, item_id long, cosine double, overlap double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark, word for word or paraphrased.

    ``benchmark`` has ``item_id`` and ``text`` and fits into memory, some 400 bytes for
    each different word. All its items share one vocabulary and one set of topics, so what
    is found depends neither on their order nor on how many are searched for in one pass.
    Null and empty items match nothing, null and empty documents hold nothing. Returns a
    row per row of ``docs`` and item found: ``doc_id, item_id, cosine, overlap`` (share of
    the item's words found in order).
    """
    docs = id_and_text(docs)
    texts = id_and_text(benchmark, "item_id").where("text is not null").distinct().toLocalIterator()
    items = sorted(((r["doc_id"], words) for r in texts if (words := words_of(r["text"]))), key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    if not items:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, overlap double")
    vocabulary = Vocabulary(items)
    texts = known_words(docs, vocabulary)
    seen, documents, passages = count_documents(texts, len(vocabulary.place))
    vocabulary.weigh(seen, documents)
    topics = fit_topics(texts, passages, vocabulary, items)
    passes = [search_items(docs, items[at : at + ITEMS_AT_ONCE], vocabulary, topics) for at in range(0, len(items), ITEMS_AT_ONCE)]
    return reduce(DataFrame.union, passes)
