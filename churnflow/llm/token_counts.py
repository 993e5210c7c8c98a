"""Word-piece counts of whole texts without building the pieces."""

from __future__ import annotations

import json
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame

from churnflow.llm.columns import id_and_text, rows_of

WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)\b|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
CACHED_WORDS = 1_000_000
LAST = 256  # added to the last byte of a word


def byte_letters() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are
    written as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_vocabulary(lines: str) -> list[tuple[int, ...]]:
    """Pieces of a tokenizer's JSON file as bytes, ``LAST`` added to a byte that must end a word."""
    model, letters = json.loads(lines)["model"], byte_letters()
    suffix = model.get("end_of_word_suffix") or ""
    pieces = []
    for piece in model["vocab"]:
        ends = bool(suffix) and piece.endswith(suffix)
        symbols = [letters.get(c, -1) for c in (piece[: -len(suffix)] if ends else piece)]
        if symbols and -1 not in symbols:
            symbols[-1] += LAST * ends
            pieces.append(tuple(symbols))
    return pieces


class PieceCounter(dict):
    """Number of greedy longest-match pieces of each word, remembered per word.

    The vocabulary is a trie. Where no piece goes on, a failure link leads to the node
    for what is left of the word once the longest pieces read so far are taken off, and
    the number of those pieces is stored with the link. One pass over a word's bytes
    therefore counts its pieces. A word that no pieces spell out counts as one.
    """

    def __init__(self, pieces: list[tuple[int, ...]]):
        super().__init__()
        self.last = LAST if any(piece[-1] >= LAST for piece in pieces) else 0
        self.next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                node = self.next[node][symbol]
            whole[node] = True
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for symbol, node in self.next[above].items():
                queue.append(node)
                if whole.get(node):
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                popped, to = self.popped[above], self.fail[above]
                while to >= 0 and symbol not in self.next[to]:
                    popped += self.popped[to]
                    to = self.fail[to]
                if to >= 0:
                    self.fail[node], self.popped[node] = self.next[to][symbol], popped

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        symbols = list(word.encode("utf-8", "surrogatepass"))
        symbols[-1] += self.last
        node = pieces = 0
        for symbol in symbols:
            while node >= 0 and symbol not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
            if node < 0:
                break
            node = self.next[node][symbol]
        while node > 0:
            pieces += self.popped[node]
            node = self.fail[node]
        self[word] = pieces = pieces if node == 0 else 1
        return pieces


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Words and greedy word pieces of every whole text, in lower case.

    ``tokenizer_file`` is a tokenizer's JSON file with a byte-level vocabulary, read
    through Spark. Words are runs of letters, single digits, runs of other signs, and
    English contractions. Null and empty texts have none. Returns ``doc_id, n_words,
    n_tokens``, one row per row.
    """
    spark = docs.sparkSession
    lines = "\n".join(r[0] for r in spark.read.text(tokenizer_file, wholetext=True).collect())
    pieces = spark.sparkContext.broadcast(read_vocabulary(lines))

    def run(batches):
        counter = PieceCounter(pieces.value)
        for ids, texts in rows_of(batches, "doc_id", "text"):
            words = [WORD.findall((t or "").lower()) for t in texts]
            tokens = [sum(map(counter.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")
