"""Secrets in texts: fixed patterns, and strings that look random to a Markov model."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.columns import id_and_text

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
# Keys in base 64 hold + and /, or - and _ where they go into addresses, and may end in =.
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{14,}+={0,2}"
SHORTEST = 16  # characters of a string, the = included
# Parts of a string, judged on their own: a key may follow a long path or an ordinary name.
PARTS = (r"[A-Za-z0-9_-]{16,}", r"[A-Za-z0-9]{16,}")
ALPHABET = 128
FALLBACK = 5  # weight, in counts, of a character's overall frequency
BLOCK = 256  # entries of a list, or characters of a text, that are handled in one piece


def _walk(entries: Column, begin: Column, add: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``add`` finds on its way through a list, in order.

    ``add`` takes where it is, a long, and an entry, and returns where it is then as ``at``
    and an array of ``kind`` as ``found``. Adding to a long array copies it, so finds are
    gathered block by block: the time grows with the list, not with its square.
    """
    none = lambda of: F.array().cast(f"array<{of}>")

    def one(state: Column, entry: Column) -> Column:
        return _with(add(state["at"], entry), lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], x["found"]).alias("found")))

    def block(state: Column, number: Column) -> Column:
        own = F.slice(entries, number * BLOCK + 1, F.lit(BLOCK))
        walked = F.aggregate(own, F.struct(state["at"].alias("at"), none(kind).alias("found")), one)
        return _with(walked, lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], F.array(x["found"])).alias("found")))

    start = F.struct(begin.cast("long").alias("at"), none(f"array<{kind}>").alias("found"))
    blocks = F.sequence(F.lit(0), F.floor((F.size(entries) - 1) / BLOCK).cast("int"))
    return F.when(F.size(entries) > 0, F.aggregate(blocks, start, block, lambda s: F.flatten(s["found"]))).otherwise(none(kind))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, keep: Column) -> Column:
    """Places of the matches that ``keep`` marks, each as ``start * 2**32 + end``.

    The lengths of the text's pieces between matches, and of the matches, add up to the
    places. ``keep`` is an array with a boolean for each match.
    """
    between = F.transform(F.split(text, pattern), lambda x: F.length(x).cast("long"))
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x).cast("long"))
    steps = F.zip_with(
        F.slice(between, F.lit(1), F.size(matches)), F.arrays_zip(matches.alias("size"), keep.alias("keep")),
        lambda gap, m: F.struct(gap.alias("gap"), m["size"].alias("size"), m["keep"].alias("keep")),
    )
    none = F.array().cast("array<bigint>")

    def add(at: Column, step: Column) -> Column:
        start = at + step["gap"]
        end = start + step["size"]
        return F.struct(end.alias("at"), F.when(step["keep"], F.array(start * (1 << 32) + end)).otherwise(none).alias("found"))

    return F.when(F.exists(keep, lambda k: k), _with(steps, lambda x: _walk(x, F.lit(0), add, "bigint"))).otherwise(none)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).otherwise(
        F.array().cast("array<string>")
    )


def _steps_of(string: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    code = lambda i: F.ascii(F.substring(string, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(string) - 1), lambda i: code(i) * ALPHABET + code(i + 1))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Long strings of all documents, as ``string`` and ``is_random``.

    What the fixed patterns know as a secret is a sample of random strings, and so are
    digests of the other strings, written in both kinds of base 64 and in hexadecimal and
    cut to the string's length. The other strings themselves are ordinary identifiers,
    paths and words; those that only contain a known secret are neither.
    """
    strings = id_and_text(docs).select(F.explode(_matches(F.col("text"), STRING)).alias("string"))
    strings = strings.where(F.length("string") >= SHORTEST)
    whole, part = (F.col("string").rlike(p) for p in (f"^({HEX}|{ACCESS_KEY})$", f"{HEX}|{ACCESS_KEY}"))
    known = F.when(whole, True).when(~part, False)
    digest = F.sha2(F.col("string").cast("binary"), 256)
    base64 = F.translate(F.base64(F.unhex(digest)), "=", "")
    same = lambda made: F.substring(made, F.lit(1), F.length("string"))
    made = F.array(
        F.struct(F.col("string").alias("string"), known.alias("is_random")),
        F.struct(same(base64).alias("string"), F.lit(True).alias("is_random")),
        F.struct(same(F.translate(base64, "+/", "-_")).alias("string"), F.lit(True).alias("is_random")),
        F.struct(same(digest).alias("string"), F.lit(True).alias("is_random")),
    )
    return strings.select(F.inline(made))


def train_string_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of neighbouring characters.

    Both models are first-order Markov chains over ASCII; where a character was rarely
    seen, they fall back on how common the next one is anywhere. ``samples`` holds ``string`` and ``is_random``; null
    strings and those under two characters teach nothing. Only counts per pair, at most
    128 squared, reach the driver.
    """
    samples = samples.where("length(string) > 1 and is_random is not null")
    pairs = samples.select("is_random", F.explode(_steps_of(F.col("string"))).alias("pair"))
    counts = pairs.where(f"pair < {ALPHABET ** 2}").groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
    )
    seen = {r["pair"]: (r["random"], r["ordinary"]) for r in counts.collect()}
    after, common = Counter(), Counter()
    for pair, both in seen.items():
        for k in (0, 1):
            after[k, pair // ALPHABET] += both[k]
            common[k, pair % ALPHABET] += both[k]
    total = [sum(both[k] for both in seen.values()) for k in (0, 1)]

    def likelihood(k: int, pair: int) -> float:
        anywhere = (common[k, pair % ALPHABET] + 0.5) / (total[k] + 0.5 * ALPHABET)
        return (seen.get(pair, (0, 0))[k] + FALLBACK * anywhere) / (after[k, pair // ALPHABET] + FALLBACK)

    ratios = [math.log(likelihood(0, pair) / likelihood(1, pair)) for pair in range(ALPHABET**2)]
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 12.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Secrets in every whole text, by kind.

    ``assign``: a value of 12 characters or more given to a name such as ``password``;
    ``access``: an access key id; ``hex``: 16 or more hexadecimal digits; ``random``:
    any other string of 16 characters or more, or such a part of one, that is
    ``e ** least_ratio`` times likelier as a random string than as an ordinary
    identifier. Null texts have none.

    Returns ``doc_id, text`` and one array per kind, with ``start * 2**32 + end`` in
    characters for each secret, one row per row. ``carry`` names further columns to keep.
    """
    text = F.col("text")
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    ratio = lambda s: F.aggregate(_steps_of(s), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    is_random = lambda s: (F.length(s) >= SHORTEST) & (ratio(s) >= least_ratio)
    carry = [*carry, "doc_id"]
    strings = {"random": STRING} | {f"_part{n}": p for n, p in enumerate(PARTS)}
    found = docs.select(*carry, F.coalesce(text, F.lit("")).alias("text"))
    found = found.select(
        "*",
        F.transform(_matches(text, ASSIGNED, 2), lambda v: F.length(v) >= 12).alias("assign"),
        F.transform(_matches(text, ACCESS_KEY), lambda v: F.lit(True)).alias("access"),
        F.transform(_matches(text, HEX), lambda v: F.lit(True)).alias("hex"),
        F.transform(_matches(text, STRING), is_random).alias("random"),
    )
    none = F.array().cast("array<boolean>")
    parts = {k: F.transform(_matches(text, p), is_random) for k, p in strings.items() if k != "random"}
    found = found.select("*", *[F.when(F.size("random") > 0, x).otherwise(none).alias(k) for k, x in parts.items()])
    patterns = dict(zip(KINDS, (ASSIGNED, ACCESS_KEY, HEX))) | strings
    found = found.select(*carry, "text", *[_spans(text, p, F.col(k)).alias(k) for k, p in patterns.items()])
    start, end = lambda x: F.shiftright(x, 32), lambda x: x.bitwiseAND((1 << 32) - 1)
    apart = lambda *kinds: lambda x: ~F.exists(F.concat(*kinds), lambda y: (start(x) < end(y)) & (start(y) < end(x)))
    found = found.withColumn("random", F.filter("random", apart(*KINDS[:3])))
    for part in list(strings)[1:]:
        found = found.withColumn("random", F.concat("random", F.filter(part, apart(*KINDS))))
    return found.select(*carry, "text", *KINDS)


def span_list(*kinds: str) -> Column:
    """The secrets of some kinds as ``kind:start:end``, comma-joined, by start and kind."""
    start, end = lambda x: F.shiftright(x, 32), lambda x: x.bitwiseAND((1 << 32) - 1)
    place = lambda n: lambda x: F.struct(start(x).alias("start"), F.lit(n).alias("kind"), end(x).alias("end"))
    marked = [F.transform(k, place(n)) for n, k in enumerate(kinds)]
    names = F.array(*map(F.lit, kinds))
    say = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(F.concat(*marked)), say), ",")


def redacted(mark: str = "[SECRET]") -> Column:
    """The text of a row of :func:`find_secrets`, each stretch of secrets replaced by ``mark``.

    What stands between secrets is taken from the text's blocks, since every look into a
    whole text would start at its first character.
    """
    start, end = lambda x: F.shiftright(x, 32), lambda x: x.bitwiseAND((1 << 32) - 1)

    def piece(blocks: Column, a: Column, b: Column) -> Column:
        first = F.floor(a / BLOCK)
        own = F.slice(blocks, (first + 1).cast("int"), (F.floor(b / BLOCK) - first + 1).cast("int"))
        return F.substring(F.array_join(own, ""), (a - first * BLOCK + 1).cast("int"), (b - a).cast("int"))

    def clean(given: Column) -> Column:
        def cut(at: Column, x: Column) -> Column:
            kept = F.when(start(x) >= at, F.array(piece(given["blocks"], at, start(x)), F.lit(mark)))
            return F.struct(F.greatest(at, end(x)).alias("at"), F.coalesce(kept, F.array().cast("array<string>")).alias("found"))

        last = F.array_max(F.transform(given["spans"], end))
        rest = piece(given["blocks"], last, F.length("text").cast("long"))
        return F.concat(F.array_join(_walk(given["spans"], F.lit(0), cut, "string"), ""), rest)

    spans = F.array_sort(F.concat(*KINDS))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    cleaned = _with(F.struct(spans.alias("spans"), blocks.alias("blocks")), clean)
    return F.when(F.size(F.concat(*KINDS)) > 0, cleaned).otherwise(F.col("text"))
