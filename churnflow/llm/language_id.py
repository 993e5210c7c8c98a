"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.columns import id_and_text, rows_of

DIMENSIONS = 1024
LETTERS = 64  # codes: 0 between words, 1-26 a-z, the rest for all other letters
UNKNOWN = "und"
SLICE = 1 << 20
REMEMBERED = 1 << 16  # trigrams whose vectors a worker keeps, one byte for each dimension
GRAMS_AT_ONCE = 1 << 12
FULL_LENGTH = 100  # characters from which a text must reach a language's whole least cosine


class LetterSpace:
    """Random vectors for letters, bound into vectors for runs of three letters.

    Each letter has a random vector of +1 and -1. A trigram's vector is the product of
    its letters' vectors, each rotated by its place; a text's vector is the sum over
    its trigrams.
    """

    def __init__(self, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
        self.places = [np.roll(letters, k, axis=1) for k in range(3)]
        codes = np.zeros(0x110000, np.uint8)
        for c in filter(lambda c: chr(c).isalpha(), range(0x110000)):
            low = ord(chr(c).lower()[0])
            codes[c] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
        self.codes = codes
        self.rows = np.full(LETTERS**3, -1, np.int32)
        self.known = np.empty((REMEMBERED, DIMENSIONS), np.int8)
        self.used = 0

    def vector(self, text: str | None) -> np.ndarray | None:
        """Unit vector of a whole text; None if it has no letter."""
        total = None
        for at in range(0, len(text or ""), SLICE):
            points = np.frombuffer(text[at : at + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
            code = np.concatenate(([0], self.codes[points], [0])).astype(np.int32)
            code = code[np.concatenate(([True], (code[1:] != 0) | (code[:-1] != 0)))]
            if len(code) < 3:
                continue
            grams, counts = np.unique((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:], return_counts=True)
            for k in range(0, len(grams), GRAMS_AT_ONCE):
                some = slice(k, k + GRAMS_AT_ONCE)
                part = counts[some].astype(np.float32) @ self._vectors(grams[some]).astype(np.float32)
                total = part if total is None else total + part
        size = 0 if total is None else float(np.linalg.norm(total))
        return total / size if size else None

    def _vectors(self, grams: np.ndarray) -> np.ndarray:
        new = grams[self.rows[grams] < 0]
        if self.used + len(new) > REMEMBERED:
            return self._bound(grams)
        self.known[self.used : self.used + len(new)] = self._bound(new)
        self.rows[new] = np.arange(self.used, self.used + len(new))
        self.used += len(new)
        return self.known[self.rows[grams]]

    def _bound(self, grams: np.ndarray) -> np.ndarray:
        first, second, third = self.places
        return first[grams // LETTERS**2] * second[grams // LETTERS % LETTERS] * third[grams % LETTERS]


def language_profiles(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language: the sum of its texts' unit vectors, less what all share.

    ``samples`` may be of any size: tasks add up vectors, and one vector per language
    reaches the driver. Rows without a language or without a letter teach nothing.
    """
    labelled = samples.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def run(batches):
        space, sums = LetterSpace(), {}
        for texts, langs in rows_of(batches, "text", "lang"):
            for text, lang in zip(texts, langs):
                if (v := space.vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "total"],
        )

    parts = labelled.where("lang is not null").mapInArrow(run, "lang string, total array<double>")
    added = F.reduce("totals", F.transform(F.col("totals")[0], lambda x: F.lit(0.0)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    rows = parts.groupBy("lang").agg(F.collect_list("total").alias("totals")).select("lang", added.alias("total")).collect()
    unit = {r["lang"]: np.array(r["total"]) / max(np.linalg.norm(r["total"]), 1e-12) for r in rows}
    if len(unit) > 1:
        shared = np.mean(list(unit.values()), axis=0)
        unit = {lang: (v - shared) / max(np.linalg.norm(v - shared), 1e-12) for lang, v in unit.items()}
    return {lang: unit[lang].astype(np.float32) for lang in sorted(unit)}


class Identifier:
    """Compares texts with the profiles of the known languages."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs, self.space = list(profiles), LetterSpace()
        self.matrix = np.stack(list(profiles.values())) if profiles else None

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and cosine of the closest profile."""
        vector = self.space.vector(text) if self.langs else None
        if vector is None:
            return UNKNOWN, 0.0, 0.0
        cosines = self.matrix @ vector
        best = int(np.argmax(cosines))
        return self.langs[best], float(1 / np.exp(10 * (cosines - cosines[best])).sum()), float(cosines[best])


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Language of every whole text: the profile with the largest cosine.

    ``score`` is the best profile's share when the cosines are weighted by a softmax,
    0 to 1. Null texts and texts without a letter get ``und`` and score 0, as does
    every text when there are no profiles; ties go to the language first in the
    alphabet. Returns ``doc_id, lang_pred, score``, one row per row.
    """

    def run(batches):
        known = Identifier(profiles)
        for ids, texts in rows_of(batches, "doc_id", "text"):
            found = [known.identify(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def least_cosines(samples: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """The cosine from which a text counts as written in a language, for each profile.

    It is a fifth of what 95 in 100 of all texts labelled with the language reach: texts
    that mix languages or repeat a few words still get over it, random letters stay near
    0, and a few wrong labels do not lower it.
    """
    labelled = samples.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def run(batches):
        known = Identifier(profiles)
        for texts, langs in rows_of(batches, "text", "lang"):
            found = [(lang, cosine) for text, lang in zip(texts, langs) for best, _, cosine in [known.identify(text)] if best == lang]
            columns = list(zip(*found)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64())], ["lang", "cosine"])

    scored = labelled.where("lang is not null").mapInArrow(run, "lang string, cosine double").groupBy("lang")
    reached = {r["lang"]: r["low"] for r in scored.agg(F.percentile_approx("cosine", 0.05).alias("low")).collect()}
    return {lang: reached.get(lang, 0.0) / 5 for lang in profiles}


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray], least: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, all columns kept, that are written in a language of the profiles.

    Rejects texts without a letter, null ones included, and texts whose cosine with the
    closest profile is under that language's in ``least`` (see :func:`least_cosines`).
    Texts of a few words share few letter runs with any profile and need less, by the
    square root of their length.
    """

    def run(batches):
        known = Identifier(profiles)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            kept = []
            for text in texts:
                lang, _, cosine = known.identify(text)
                kept.append(lang in least and cosine >= least[lang] * min(1, len(text) / FULL_LENGTH) ** 0.5)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
