"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.columns import id_and_text, rows_of

BUCKETS = 1 << 20
WORD = re.compile(r"\w+")
CACHED_WORDS = 1_000_000
LEAST_CHI_SQUARE = 32  # chance alone lifts less than one of all buckets over it


class TermHasher(dict):
    """Hash bucket of each word, remembered for the words seen last."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = bucket = crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket

    def terms(self, text: str | None) -> set[int]:
        return set(map(self.__getitem__, set(WORD.findall((text or "").lower()))))


def informative_terms(labelled: DataFrame, keep: int = 2048) -> list[int]:
    """Hashed terms whose presence says most about the label, by a signed chi-square.

    Tasks count terms per label over whole texts; counts are bounded by the number of
    hash buckets, and only the ``keep`` best reach the driver.
    """

    def run(batches):
        hasher, counts = TermHasher(), np.zeros((2, BUCKETS + 1), np.int64)
        for texts, labels in rows_of(batches, "text", "label"):
            for text, label in zip(texts, labels):
                terms = hasher.terms(text)
                counts[int(label), np.fromiter(terms, np.int64, len(terms))] += 1
                counts[int(label), BUCKETS] += 1
        seen = np.nonzero(counts.sum(axis=0))[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["term", "clean", "toxic"]
        )

    counts = labelled.mapInArrow(run, "term long, clean long, toxic long").groupBy("term")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counts.where(F.col("term") == BUCKETS).first()
    if total is None or not total["clean"] or not total["toxic"]:
        return []
    share = total["toxic"] / (total["toxic"] + total["clean"])
    seen = F.col("toxic") + F.col("clean")
    chi = (F.col("toxic") - seen * share) ** 2 / (seen * share * (1 - share))
    best = counts.where((F.col("term") < BUCKETS) & (seen >= 5) & (chi > LEAST_CHI_SQUARE)).orderBy(chi.desc(), "term").limit(keep)
    return sorted(r["term"] for r in best.select("term").collect())


def label_sample(labels: DataFrame, max_rows: int = 50_000, seed: int = 11) -> DataFrame:
    """About ``max_rows`` rows of ``doc_id`` and ``label`` to learn from, drawn by a hash of the id.

    So few ids fit in every task's memory, so their texts can be picked out without
    moving the documents.
    """
    rows = labels.select("doc_id", F.col("label").cast("int")).where("doc_id is not null and label in (0, 1)")
    n = rows.count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))
    return rows.where(drawn < int((1 << 20) * min(1, max_rows / max(1, n))))


def train_toxicity(labelled: DataFrame, keep: int = 2048, factors: int = 4, rounds: int = 100, seed: int = 11) -> dict:
    """Fit a factorization machine on ``text`` and ``label`` (0 or 1).

    Beside a weight per term it learns a vector per term, whose products raise or lower
    the score of pairs of terms, such as an insult next to the mention of a group.
    Without rows of both labels the model scores every text by the share of label 1.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("label").cast("int")).where("label in (0, 1)")
    terms = informative_terms(labelled, keep)
    if not terms:
        mean = min(max(labelled.agg(F.avg("label")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
        return {"terms": [], "bias": float(np.log(mean / (1 - mean))), "linear": np.empty(0), "factors": np.empty((0, factors))}
    known = set(terms)

    def run(batches):
        hasher = TermHasher()
        for texts, labels in rows_of(batches, "text", "label"):
            found = [[str(t) for t in sorted(hasher.terms(x) & known)] for x in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.string())), pa.array(map(float, labels), pa.float64())], ["found", "label"]
            )

    spark = labelled.sparkSession
    vectors = CountVectorizerModel.from_vocabulary(list(map(str, terms)), inputCol="found", outputCol="features", binary=True)
    rows = vectors.transform(labelled.mapInArrow(run, "found array<string>, label double")).select("features", "label")
    rows = rows.coalesce(spark.sparkContext.defaultParallelism).persist()
    machine = FMClassifier(factorSize=factors, maxIter=rounds, stepSize=0.1, regParam=1e-4, solver="adamW", seed=seed)
    fitted = machine.fit(rows)
    rows.unpersist()
    return {
        "terms": terms,
        "bias": float(fitted.intercept),
        "linear": fitted.linear.toArray(),
        "factors": fitted.factors.toArray(),
    }


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Probability that a reader would label each whole text toxic.

    Null and empty texts are scored by the model's bias alone. Returns ``doc_id,
    score``, one row per row.
    """
    place = {t: i for i, t in enumerate(model["terms"])}
    bias, linear, factors = model["bias"], model["linear"], model["factors"]

    def run(batches):
        hasher, known = TermHasher(), place.keys()
        for ids, texts in rows_of(batches, "doc_id", "text"):
            margins = np.full(len(ids), bias)
            for k, text in enumerate(texts):
                if found := [place[t] for t in sorted(hasher.terms(text) & known)]:
                    v = factors[found]
                    margins[k] += linear[found].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")
