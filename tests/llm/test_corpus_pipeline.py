"""The corpus pipeline from documents to packed sequences, on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest
from churnflow.llm import language_id
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The smallest documents table with repeated and null rows and columns named like the scan's own."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = docs.limit(3).withColumn("doc_id", F.col("doc_id") + 1_000_000).withColumn("text", F.lit(None).cast("string"))
    docs = docs.unionByName(docs.limit(9)).unionByName(odd)
    docs.withColumns({"random": F.lit(1), "assign": F.lit("x"), "_part0": F.lit(None).cast("int")}).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_the_columns_and_pack_what_is_left(spark, folder, tmp_path):
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        if name != "sequence packing":
            assert docs.columns == source.columns, name
            assert docs.count() <= before.count()
        if name == "near-duplicate removal":
            assert docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    assert {r[0] for r in docs.select("doc_id").distinct().collect()} == {r[0] for r in before.select("doc_id").collect()}
    spaces = docs.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert spaces.where("used > 1024 OR used <> end").isEmpty()
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_signs_are_no_letters():
    space = language_id.LetterSpace()
    for text in ("�" * 12, "・。「」", "𝟘𝟙𝟚", "１２３", "（）", "　", "12 34!", "", None):
        assert space.vector(text) is None, text
    assert all(space.vector(text) is not None for text in ("é", "漢字", "ひらがな", "ａｂ"))


def test_all_trigrams_need_little_memory():
    space = language_id.LetterSpace()
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 37)] + [chr(97 + k) for k in range(26)]
    text = "".join(a + b + c for a in letters for b in letters for c in letters)
    assert abs(float((space.vector(text) ** 2).sum()) - 1) < 1e-3
    assert space.known.nbytes <= 1 << 26 and space.used <= len(space.known)
