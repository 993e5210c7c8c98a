"""Corpus jobs over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import (
    chat_examples,
    conversation_repair,
    decontamination,
    language_id,
    manifest,
    packing,
    repeats,
    secret_scan,
    simhash,
    suffixes,
    token_counts,
    toxicity,
    vector_search,
)
from churnflow.llm.columns import held_out
from churnflow.sources.tables import read_source


def tokenizer_path(name: str) -> str:
    """File of a public tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(read_source(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_source(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    return vector_search.nearest_by_product(read_source(spark, data_dir, "embeddings"), F.expr("vec_id % 20 = 0"))


def score_documents_for_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out quarter."""
    docs = read_source(spark, data_dir, "documents")
    labels = read_source(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    sample = toxicity.label_sample(labels.where(~held_out(F.col("doc_id"))))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled.select("text", "label")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from known languages outside the held-out quarter."""
    docs = read_source(spark, data_dir, "documents")
    profiles = language_id.language_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_language(docs, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(read_source(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier document has."""
    kept = repeats.without_repeats(read_source(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def chat_example_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations as training examples and read them back."""
    return chat_examples.read_examples(chat_examples.prefix_examples(conversations))


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_source(spark, data_dir, "documents")
    ratios = secret_scan.train_string_models(secret_scan.labelled_strings(docs))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS]
    base = secret_scan.span_list("assign", "access", "hex")
    return secret_scan.find_secrets(docs, ratios).select(
        "doc_id",
        *counts[:3],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(*secret_scan.KINDS).alias("spans"),
        counts[3],
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item it gives away."""
    return decontamination.find_leaks(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its cheapest repair and a digest of the result.

    ``conversations`` lists the ids to report, those without any turn left included.
    """
    edits = conversation_repair.repair_conversations(turns)
    count = lambda condition: F.count(F.when(condition, 1))
    in_order = lambda column: F.transform(F.sort_array(F.collect_list(F.struct("place", column))), lambda x: x["kept"])
    kept = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("kept")
    repaired = edits.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(~F.col("legal")).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(in_order(F.col("edit").alias("kept")), "").alias("audit"),
        F.sha2(F.array_join(in_order(kept), "\n").cast("binary"), 256).alias("repaired_sha256"),
    )
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = ids.join(repaired, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(F.col(n).cast("long"), F.lit(0)).alias(n) for n in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def check_against_manifest(docs: DataFrame, arrived: str) -> DataFrame:
    """Manifest of the documents, and whether the texts in column ``arrived`` still fit it."""
    fields = lambda text: [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)]
    leaves = docs.select(
        "doc_id",
        "lang",
        manifest.leaf_digest(*fields("text")).alias("leaf"),
        manifest.leaf_digest(*fields(arrived)).alias("found"),
    )
    rows = manifest.merkle_manifest(leaves, "lang", "doc_id", "leaf", carry=("found",))
    rows = rows.withColumn("folded_root", manifest.folded_root(F.col("found"), F.col("path")))
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without strings of 200 bytes or more that occur anywhere else too."""
    kept = suffixes.without_repeated_bytes(read_source(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
