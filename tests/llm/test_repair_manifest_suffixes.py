"""Conversation repair, dataset manifest and repeated bytes against plain versions of each job.

All turns and documents are made up for these tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from churnflow.llm import conversation_repair, manifest, queries, suffixes
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string, cost string, place string"
FULL = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """Cost, letters and result by trying all edits, cheapest and then first letters first."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(" \t\n\v\f\r")
        faults.append(2 if not said or turn in seen else said[-1] not in ".!?")
        seen.add(turn)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, out
        if (i, last) in done:
            continue
        done.add((i, last))
        speakers = {"": "us", "s": "u", "u": "a", "a": "u"}[last]
        for s in speakers.replace("s", ""):
            heapq.heappush(heap, (cost + 3, letters + "I", i, s, (*out, (FULL[s], ""))))
            if i < len(turns) and faults[i] < 2:
                heapq.heappush(heap, (cost + 3 + 3 * faults[i], letters + "R", i + 1, s, (*out, (FULL[s], turns[i][1]))))
        if i < len(turns):
            role = turns[i][0][:1]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last, out))
            if faults[i] < 2 and role and role in speakers:
                heapq.heappush(heap, (cost + 3 * faults[i], letters + "K", i + 1, role, (*out, turns[i])))


def test_repairs_are_the_cheapest_and_first_by_letters(spark):
    draw = random.Random(4)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é?", *(f"Line {k}." for k in range(30))]
    sizes = [*range(1, 9)] * 25 + [64, 65, 128, 400]
    rows = [
        (c, t, draw.choices(roles, (9, 9, 2, 1, 1, 1))[0], draw.choice(texts) if n < 60 else f"Turn {draw.randrange(300)}.")
        for c, n in enumerate(sizes)
        for t in range(n)
    ]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(7)
    found = defaultdict(list)
    for r in conversation_repair.repair_conversations(df).orderBy("conv_id", "place").collect():
        found[r["conv_id"]].append(r)
    for c in range(len(sizes)):
        plain = [(" " if r is None else r, " " if x is None else x) for i, _, r, x in rows if i == c]
        cost, letters, out = cheapest_repair(plain)
        assert (sum(r["cost"] for r in found[c]), "".join(r["edit"] for r in found[c])) == (cost, letters)
        assert tuple((r["role"], r["text"]) for r in found[c] if r["edit"] != "D") == out


def test_repair_of_null_numbers_repeated_rows_and_nothing(spark):
    rows = [(None, None, "assistant", "Hello.")] * 2 + [(None, 3, "user", "Hi."), (7, None, None, None)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    ids = spark.createDataFrame([(None,), (7,), (8,)], "conv_id long")
    got = {r["conv_id"]: r for r in queries.repair_digests(df, ids).collect()}
    cost, letters, _ = cheapest_repair([r[2:] for r in rows[:3]])
    assert (got[None]["audit"], got[None]["cost"], got[None]["duplicate"], got[None]["illegal"]) == (letters, cost, 1, 1)
    assert (got[7]["audit"], got[7]["cost"], got[7]["gaps"]) == ("D", 4, 0)
    assert got[8]["audit"] == "" and got[8]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert conversation_repair.repair_conversations(df.limit(0)).count() == 0


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and for each leaf its siblings to the left and right, level by level."""
    nodes, paths = [(h, [i]) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for j, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(h for h, _ in run[:j]), "".join(h for h, _ in run[j + 1 :])))
        nodes = [(joined(*[h for h, _ in run]), [i for _, m in run for i in m]) for run in runs]
    return nodes[0][0], paths


@pytest.mark.parametrize("fan_levels", [4, 1])
def test_manifest_equals_plain_trees(spark, monkeypatch, fan_levels):
    # With one level to a block, even small trees need several tiers of blocks.
    monkeypatch.setattr(manifest, "LEVELS", fan_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**fan_levels)
    sizes = {None: 9, "": 1, "de": 8, "en": 600, "é": 65}
    rows = [(i, lang, joined(str(i), str(lang)), f"n{i}") for lang, n in sizes.items() for i in [None, *range(n - 1)]]
    df = spark.createDataFrame(rows, "id long, tree string, hash string, n string").repartition(5)
    got = {
        (r["tree"], r["id"]): r for r in manifest.merkle_manifest(df, "tree", "id", "hash", carry=("n",)).collect()
    }
    trees = {lang: plain_tree([h for _, x, h, _ in rows if x == lang]) for lang in sizes}
    root, upper = plain_tree([trees[lang][0] for lang in sizes])
    assert len(got) == len(rows)
    for k, lang in enumerate(sizes):
        mine = [r for r in rows if r[1] == lang]
        for (i, _, leaf, n), path in zip(mine, trees[lang][1]):
            r = got[lang, i]
            assert (r["leaf"], r["n"], r["subroot"], r["root"]) == (leaf, n, trees[lang][0], root)
            assert [tuple(s) for s in r["path"]] == path + upper[k]


def test_manifest_shows_which_rows_changed(spark):
    rows = [(i, "s", None, None, f"Text {i}", f"Text {i}" if i % 5 else "other") for i in [*range(40), 7]]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, arrived string")
    got = queries.check_against_manifest(df, "arrived")
    assert sorted((r["doc_id"], r["verified"]) for r in got.collect()) == sorted((r[0], r[0] % 5 != 0) for r in rows)
    assert queries.check_against_manifest(df.limit(0), "arrived").count() == 0


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array(letters):
    draw = random.Random(letters)
    for n in [*range(30), 400]:
        x = [draw.randint(1, letters) for _ in range(n)]
        assert suffixes.suffix_array(np.array(x, np.int64)).tolist() == sorted(range(n), key=lambda i: x[i:])


@pytest.mark.parametrize("most_pieces", [2_000, 0])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(suffixes, "PIECES_PER_LANDMARK", most_pieces)
    draw = random.Random(9)
    words = lambda n: " ".join("".join(draw.choices("abcdeéß🙂", k=5)) for _ in range(n))
    passage, edge = words(60), "x" * 100 + words(20)
    texts = [None, "", "", "short", "short", "a" * 500, "ab" * 120, passage, passage, words(4000)]
    texts += [words(draw.randrange(60)) + passage[k:] + words(9) for k in range(0, 250, 17)]
    texts += [edge[:k] + words(30) for k in (198, 199, 200, 201)] + [passage + words(50) + passage]
    docs = spark.createDataFrame(
        [(None if i == 4 else i // 2, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, key string, mark string"
    )
    data = [(t or "").encode() for t in texts]
    count = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    want = []
    for (doc_id, *_), b in zip(docs.collect(), data):
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if count[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + (len(b) > 0 and gone[0]))
        want.append((doc_id, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])))
    got = suffixes.without_repeated_bytes(docs)
    assert sorted([(*r[:4], bytes(r[4])) for r in got.collect()], key=repr) == sorted(want, key=repr)
    assert suffixes.without_repeated_bytes(docs.limit(0)).count() == 0
