"""Training examples from conversations: every assistant reply with all that came before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# What may follow "<" or "[" in the control strings of this and other common templates.
TAILS = r"\||/?s>|/?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character.

    Backslashes already there are kept and get one more, so :func:`unescape` gives back
    exactly the text.
    """
    return F.regexp_replace(text, rf"([<\[]\\*)(?={TAILS})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={TAILS})", "$1")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn, with all earlier turns as its context.

    Takes ``conv_id, turn, role, text``. Turns are written one after another as
    ``<|start|>role<|text|>text<|end|>``; only the text of the example's last turn is to
    be learned. What follows the last reply, or a conversation without one, becomes an
    example with nothing to learn. Null roles and texts are empty; turns with equal
    numbers, repeated rows included, are all kept, by role and text; null numbers come
    first.

    Returns ``conv_id, position`` (of the last turn, from 0), ``formatted``, and the
    characters to learn, ``loss_start`` and ``loss_length``.
    """
    written = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turns = conversations.select("conv_id", "turn", written("role").alias("role"), written("text").alias("text"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    turns = turns.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"),
        F.transform(
            "turns",
            lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)),
        ).alias("parts"),
    )
    last = F.size("parts") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("replies", i) | (i == last))
    examples = turns.select("*", F.explode(ends).alias("position")).select(
        "conv_id",
        "position",
        F.array_join(F.slice("parts", F.lit(1), F.col("position") + 1), "").alias("formatted"),
        F.when(F.get("replies", "position"), F.length(F.get("texts", "position"))).otherwise(0).alias("loss_length"),
    )
    start = F.length("formatted") - len(END) - F.col("loss_length")
    return examples.select("conv_id", "position", "formatted", start.alias("loss_start"), "loss_length")


def read_examples(examples: DataFrame) -> DataFrame:
    """What a trainer gets out of the examples of each conversation.

    The turns are read back from the longest example, and the learned text from under
    every example's loss span, both unescaped. Returns ``conv_id, n_turns,
    turns_sha256`` (of role, newline, text, newline for each turn), ``loss_chars,
    loss_sha256, formatted_chars, n_examples``.
    """
    learned = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "position").alias("longest"),
        F.sort_array(F.collect_list(F.struct("position", learned.alias("text")))).alias("learned"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    parts = F.filter(F.split("longest", r"<\|end\|>"), lambda p: p != "")
    turn = lambda p: F.concat(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), TEXT, 1)),
        F.lit("\n"),
        unescape(F.substring_index(p, TEXT, -1)),
        F.lit("\n"),
    )
    whole = whole.select(
        "*",
        F.transform(parts, turn).alias("turns"),
        F.array_join(F.transform("learned", lambda x: x["text"]), "").alias("loss"),
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join("turns", "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
