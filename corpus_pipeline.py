"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the data folder,
and its result is written before the next stage reads it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import decontamination, language_id, packing, secret_scan, simhash
from churnflow.llm.queries import tokenizer_path
from churnflow.session import checkpoint_dir
from churnflow.sources.tables import read_source


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the corpus is labelled with."""
    profiles = language_id.language_profiles(docs)
    return language_id.in_known_language(docs, profiles, language_id.least_cosines(docs, profiles))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of a document that is there several times, one row stays. Null texts count as empty, and
    rows without an id stay unless another has the same text.
    """
    copies = simhash.simhash_groups(docs).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_source(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay, null texts as empty ones."""
    ratios = secret_scan.train_string_models(secret_scan.labelled_strings(docs))
    # All other columns travel as one, so that none can clash with those of the scan.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    clean = secret_scan.find_secrets(docs.select("doc_id", "text", others), ratios, carry=("others",))
    clean = clean.select("others.*", secret_scan.redacted().alias("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1,024 tokens.

    Each row is a piece of a document with its token ids; the ids of a sequence's pieces,
    in order of their offsets, are the sequence.
    """
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each result is kept as Parquet."""
    docs, folder = read_source(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
