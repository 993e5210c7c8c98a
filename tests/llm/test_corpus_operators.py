"""Corpus operators against brute force, round trips and held-out accuracy, on rows made here."""

from __future__ import annotations

import hashlib
import json
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from churnflow.llm import (
    chat_examples,
    decontamination,
    language_id,
    packing,
    queries,
    repeats,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)
from churnflow.llm.components import connected_components
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, piece string, fp string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "va") for b in ("ner", "dit", "pol", "gax", "bem", "zur", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \t\n", "one", "é ñ  ß", "\x1c odd \x0b space", "🙂 🙂", prose(1, 30_000)]


@pytest.fixture(scope="module")
def texts():
    shared = prose(2, 70)
    near = prose(3, 400).split()
    copies = [" ".join(near[:k] + ["changed"] + near[k + 1 :]) for k in range(5, 60, 9)]
    return [*ODD, *ODD, *(f"{prose(10 + k, 80)} {shared} {prose(40 + k, k)}" for k in range(12)), *copies, "ka " * 90, "lo " + "ka " * 70]


def test_components_reach_the_smallest_node(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20, 60)] + [(7, 3), (7, 7), (3, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(21, 61), 20), 7: 3}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("spare", [None, 2, 4])
def test_simhash_groups_match_all_pairs(spark, texts, spare):
    rows = simhash.simhash_groups(documents(spark, texts), spare=spare).collect()
    fps = {r["doc_id"]: r["fp"] % 2**64 for r in rows}
    assert fps == {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    group = dict(zip(fps, fps))
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert fps[0] == fps[1] == 0
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_close_fingerprints_agree_on_a_block_key():
    rng = random.Random(8)
    for spare in (1, 2, 3, 4, 5):
        masks = simhash.block_masks(4, spare)
        assert all(-(2**63) <= m < 2**63 for m in masks)
        for _ in range(200):
            changed = sum(1 << k for k in rng.sample(range(64), 4))
            assert any(m & changed == 0 for m in masks)
    assert simhash.spare_blocks(1_000_000, 4) == 1 < simhash.spare_blocks(1_000_000_000, 4)


def test_close_links_connect_what_is_close():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    fps = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << k) for k in range(0, 60, 3))]))
    a, b = simhash.close_links(fps, 2)
    assert len(a) == len(fps) - 40 and len(set(b.tolist())) == 40


def test_spark_and_python_hash_shingles_alike(spark):
    row = spark.sql("select xxhash64('one two') as h").first()
    assert simhash.xxh64_intdigest("one two", simhash.HASH_SEED) == row["h"] % 2**64


def test_packing_round_trip(spark, texts):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    encoder = packing.TextEncoder(path)
    rows = packing.pack_documents(documents(spark, texts), path, keep_ids=True).collect()
    ids = {i: [*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids"] == part and r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, own in ids.items():
        lengths = [n for _, _, n in sorted(pieces[i])]
        assert sum(lengths) == len(own) and all(n == 1024 for n in lengths[1:])
        assert [s for _, s, _ in sorted(pieces[i])] == np.cumsum([0, *lengths[:-1]]).tolist()
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(own[-1]) <= 1024
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_bins_hold_every_item_once():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randint(1, 60): rng.randint(1, 30) for _ in range(rng.randint(1, 25))}
        bins, ranks = defaultdict(list), defaultdict(list)
        for length, first, items, first_bin, among, offset in packing.plan_bins(counts, 60):
            for r in range(items):
                ranks[length].append(first + r)
                bins[first_bin + r % among].append((offset + r // among * length, length))
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for own in bins.values():
            own.sort()
            assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(own[-1]) <= 60


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 8])
def test_repeats_match_brute_force(spark, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", 2000)
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, words in enumerate(split):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    rows = {r["doc_id"]: r for r in repeats.without_repeats(documents(spark, texts), crowded=crowded).collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["text"]) == (len(words), len(gone), " ".join(kept))
    assert repeats.without_repeats(documents(spark, [])).count() == 0


def test_groups_of_a_common_phrase_stay_bounded(spark):
    phrase = prose(1, 24)
    for n in (100, 400):
        docs = [f"{prose(1000 + k, 60)} {phrase} {prose(5000 + k, 60)}" for k in range(n)]
        rows = documents(spark, docs)
        crowded = repeats.crowded_landmarks(rows, 50, sum(map(len, docs)), 300)
        counts = Counter()
        for text in docs:
            words = np.array([repeats.xxh64_intdigest(w) for w in text.encode().split()], np.uint64)
            counts.update(repeats.window_names(words, 50)[0].tolist())
        assert counts.most_common(1)[0][1] > 2 * n
        assert max(c for landmark, c in counts.items() if landmark not in set(crowded.tolist())) < 300


def test_chat_examples_round_trip(spark):
    # Made-up turns, some holding control strings of this and other templates.
    turns = [
        (1, 1, "assistant", "yes </s>[INST] <|end|>"), (1, 0, "user", r"<\|text|> [\\/INST] <<SYS>>"), (1, 2, "user", None),
        (1, 3, "assistant", "more<"), (2, 0, "user", "alone"), (3, None, None, "x"), (3, 1, "assistant", ""), (3, 1, "assistant", ""),
    ]
    conversations = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    examples = chat_examples.prefix_examples(conversations)
    rows = {r["conv_id"]: r for r in chat_examples.read_examples(examples).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, row in rows.items():
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        learned = "".join(t[3] for t in own if t[2] == "assistant")
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
    assert examples.where("conv_id = 1").count() == 2 and examples.where("conv_id = 2").first()["loss_length"] == 0
    assert chat_examples.read_examples(chat_examples.prefix_examples(conversations.limit(0))).count() == 0


def test_secrets_of_every_kind(spark):
    # Made-up credentials.
    key, random_string = "AKIA" + "Q7" * 8, "qT7zR9xK2mW8vL4pB6nJ3c"
    texts = [None, "", f'ñ token = "{"ab12" * 5}" {key}', "token: token: short", f"id {random_string} end", "considerablyordinaryword " * 3]
    plain = [f"{a}{b}{c}{d}{e}" for a in WORDS[:9] for b in WORDS[:6] for c in WORDS[9:12] for d in WORDS[:3] for e in ("lined", "words")]
    ratios = secret_scan.train_string_models(secret_scan.labelled_strings(documents(spark, [*plain, *["considerablyordinaryword"] * 40])))
    found = secret_scan.find_secrets(documents(spark, texts), ratios)
    rows = found.select("doc_id", secret_scan.span_list(*secret_scan.KINDS).alias("spans"), secret_scan.redacted().alias("clean"))
    got = {r["doc_id"]: (r["spans"], r["clean"]) for r in rows.collect()}
    assert got[0] == got[1] == ("", "") and got[3][0] == "" and got[5] == ("", texts[5])
    assert got[2] == ("assign:2:31,hex:11:31,access:33:53", 'ñ [SECRET]" [SECRET]')
    assert got[4] == ("random:3:25", "id [SECRET] end")


def test_keys_with_signs_are_found_whole(spark):
    # Made-up keys, in both kinds of base 64.
    keys = ["qT7z+R9xK2mW8/vL4pB6nJ3c", "Zk3-Vb8_Qw5xN1-tYr7LmP0s", "h8Kz/2Qp+Xv7Rt1Lw9/Bn4Gd+Ys6Mf3Jc0Ua5Eo", "W9x/Kq2Zt7+LbR4vTn8Pyg=="]
    plain = [f"{a}{b}/{c}{d}-{e}/{a}-{c}" for a in WORDS[:9] for b in WORDS[:6] for c in WORDS[9:12] for d in WORDS[:3] for e in ("lined", "words")]
    ordinary = ["kaner/lodit-words/miner/rupol", "well-ordered-kaner-words"]
    path = "kaner/lodit-words/miner/rupol-lined/kaner/lodit/"
    texts = [*(f"id {k} end" for k in keys), *ordinary, f"{path}qT7zR9xK2mW8vL4pB6nJ3c"]
    ratios = secret_scan.train_string_models(secret_scan.labelled_strings(documents(spark, [*plain, *ordinary])))
    found = secret_scan.find_secrets(documents(spark, texts), ratios).select("doc_id", secret_scan.redacted().alias("clean"))
    clean = {r["doc_id"]: r["clean"] for r in found.collect()}
    assert clean == dict(enumerate([*["id [SECRET] end"] * 4, *ordinary, f"{path}[SECRET]"]))


def test_texts_full_of_secrets_take_time_in_proportion(spark):
    # Made-up hexadecimal keys.
    keys = [hashlib.sha256(str(k).encode()).hexdigest()[: 16 + k % 9] for k in range(20_000)]
    text = lambda n: "ñ🙂 " + "".join(f"{k}{' ,é'[i % 3] * (1 + i % 700 // 699 * 600)}" for i, k in enumerate(keys[:n]))
    ratios, seconds = [0.0] * secret_scan.ALPHABET**2, []
    for n in (200, 10_000, 20_000):
        found = secret_scan.find_secrets(documents(spark, [text(n)]), ratios)
        begin = time.monotonic()
        row = found.select(secret_scan.span_list("hex").alias("spans"), secret_scan.redacted().alias("clean")).first()
        seconds.append(time.monotonic() - begin)
        want = [f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{16,}", text(n))]
        assert row["spans"].split(",") == want and row["clean"] == re.sub("[0-9a-f]{16,}", "[SECRET]", text(n))
    assert seconds[2] < 3 * seconds[1] + 1, seconds


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0, None]), (9004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest_by_product(table, F.expr("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found[q]))
    assert set(found) == set(range(0, 3000, 20)) and hits >= 0.97 * 1500
    assert vector_search.nearest_by_product(table.limit(0), F.expr("vec_id % 20 = 0")).count() == 0


def test_languages_and_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.identify_document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = queries.score_documents_for_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    means = {r["toxic"]: r["m"] for r in scored.groupBy("toxic").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > 0.4 and means[0] < 0.1


def test_only_known_languages_are_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    letters = random.Random(2).choices("abcdefghijklmnopqrstuvwxyz    ", k=2000)
    foreign = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "".join(letters),  # made up for this test
        "12 34",
        None,
    ]
    others = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    profiles = language_id.language_profiles(docs)
    kept = language_id.in_known_language(docs.union(others), profiles, language_id.least_cosines(docs.union(others), profiles))
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in with_letters.collect()}


def test_models_without_anything_to_learn_from(spark):
    docs = documents(spark, [None, "", "12 34", "word"])
    assert {r["lang_pred"] for r in language_id.identify_language(docs, language_id.language_profiles(docs)).collect()} == {"und"}
    model = toxicity.train_toxicity(docs.select("text", F.lit(0).alias("label")))
    assert all(r["score"] < 0.01 for r in toxicity.score_toxicity(docs, model).collect())
    assert secret_scan.find_secrets(docs, secret_scan.train_string_models(secret_scan.labelled_strings(docs))).count() == 4


def test_leaks_and_paraphrases_are_found(spark):
    items = [prose(100 + k, 30) for k in range(12)]
    changed = items[1].split()
    changed[::5] = ["other"] * 6
    texts = [None, "", prose(7, 500), f"{prose(8, 90)} {items[0].upper()}, {prose(9, 40)}", f"{prose(5, 33)} {' '.join(changed)} {prose(6, 70)}"]
    texts += [" ".join(random.Random(k).choices([f"w{i}" for i in range(400)], k=200)) for k in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert {(3, 0), (4, 1)} <= found and {d for d, _ in found} == {3, 4}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_topics_are_fitted_on_the_passages_of_all_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(rng.choices([*words, "unknown"], k=rng.choice([0, 5, 40, 90]))) for _ in range(6000)]
    items = [(k, [w.encode() for w in rng.choices(words, k=30)]) for k in range(40)]
    vocabulary = decontamination.Vocabulary(items)
    stored = decontamination.known_words(documents(spark, texts), vocabulary)
    seen, held, passages = decontamination.count_documents(stored, len(vocabulary.place))
    vocabulary.weigh(seen, held)

    def matrix(rows):
        counts = np.zeros((len(rows), len(vocabulary.place)))
        for row, some in zip(counts, rows):
            np.add.at(row, some, vocabulary.weights[some])
        return counts / np.sqrt([(vocabulary.weights[some] ** 2).sum() for some in rows])[:, None]

    split = [decontamination.words_of(t) for t in texts]
    span = decontamination.FIT_SPAN
    rows = [vocabulary.known(w[k : k + span])[1] for w in split for k in range(0, len(w), span)]
    a, b = matrix([r for r in rows if len(r)]), matrix([vocabulary.known(w)[1] for _, w in items])
    assert (held, passages) == (6000, len(a))
    basis = np.random.default_rng(3).normal(size=(len(vocabulary.place), decontamination.TOPICS + 8))
    for _ in range(2):
        basis = np.linalg.qr(a.T @ (a @ basis) / len(a) + b.T @ (b @ basis) / len(b))[0]
    wanted = basis[:, : decontamination.TOPICS] * vocabulary.weights[:, None]
    assert np.allclose(decontamination.fit_topics(stored, passages, vocabulary, items), wanted, atol=1e-2)


@pytest.mark.parametrize("every", [3, 1])
def test_leaks_held_by_many_documents_are_found(spark, every):
    other = lambda k, n: " ".join(random.Random(k).choices([f"w{i}" for i in range(400)], k=n))
    items = [prose(300, 30), other(301, 40), other(302, 25)]
    texts = [f"{other(k, 50 + k)} {items[0] if k % every == 0 else ''} {other(90 + k, 60)}" for k in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(k, 0) for k in range(0, 60, every)}


def test_leaks_of_every_length_are_found_at_every_offset(spark):
    rng = random.Random(6)
    words = [a + b for a in WORDS for b in WORDS]
    some = lambda n: rng.choices(words, k=n)
    items = [some(n) for n in (15, 17, 23, 30, 33, 41, 47, 59, 64, 65, 100, 150, 300, 600)]
    texts, planted = [], set()
    for i, item in enumerate(items):
        for offset in range(0, 64, 3):
            changed = list(item)
            for k in rng.sample(range(len(item)), len(item) // 5 if offset % 2 else 0):
                changed[k] = rng.choice(words)
            planted.add((len(texts), i))
            texts.append(" ".join([*some(offset), *changed, *some(70)]))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == planted


def test_leaks_do_not_depend_on_the_order_or_the_passes(spark, monkeypatch):
    words = [a + b for a in WORDS for b in WORDS]
    some = lambda k, n: random.Random(k).choices(words, k=n)
    items = [(k, " ".join(some(k, 20 + k % 30))) for k in range(1500)]
    texts = [" ".join([*some(5000 + k, 60), items[k * 37][1], *some(6000 + k, 60)]) for k in range(40)]
    found = []
    for rows, at_once in ((items, decontamination.ITEMS_AT_ONCE), (items[::-1], 400)):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        leaks = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(rows, "item_id long, text string"))
        found.append({(r["doc_id"], r["item_id"]) for r in leaks.collect()})
    assert found[0] == found[1] == {(k, k * 37) for k in range(40)}


def test_piece_counts_match_greedy_search(spark, texts):
    path = queries.tokenizer_path("word_bpe_49k.json")
    with open(path) as f:
        vocabulary = set(token_counts.read_vocabulary(json.dumps(json.load(f))))

    def greedy(word: str) -> int:
        symbols, at, n = list(word.encode()), 0, 0
        symbols[-1] += token_counts.LAST
        while at < len(symbols):
            at = next(e for e in range(len(symbols), at, -1) if tuple(symbols[at:e]) in vocabulary)
            n += 1
        return n

    for row in token_counts.count_tokens(documents(spark, texts), path).collect():
        words = token_counts.WORD.findall((texts[row["doc_id"]] or "").lower())
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(map(greedy, words)))


def test_failure_links_pop_several_pieces():
    counter = token_counts.PieceCounter([tuple(p) for p in (b"a", b"b", b"c", b"ab", b"abcd", b"bcx")])
    assert [counter[w] for w in ("abcd", "abc", "abcab", "bcx", "bca", "abz")] == [1, 2, 3, 1, 3, 1]


def test_common_and_rare_words_count_alike(monkeypatch):
    monkeypatch.setattr(decontamination, "COMMON_WORDS", 5)
    rng = np.random.default_rng(1)
    weights, thin = (rng.random(20) + 1).astype(np.float32), rng.normal(size=(20, 4)).astype(np.float32)
    texts = [(rng.integers(0, 20, 90).astype(np.int32), np.array([0, 7, 40], np.int32)), (np.zeros(0, np.int32), np.zeros(0, np.int32))]
    passages = np.array([np.bincount(p, minlength=20) for p in np.split(texts[0][0], [7, 40])])
    matrix = passages * weights / np.sqrt(passages @ weights**2)[:, None]
    assert np.allclose(decontamination.product(texts, weights, thin), matrix.T @ (matrix @ thin), rtol=1e-3, atol=1e-3)


def test_words_of_an_item_are_counted_within_a_passage():
    rng = np.random.default_rng(2)
    items = [(k, [b"%d" % w for w in rng.integers(0, 30, size)]) for k, size in enumerate((3, 20, 150))]
    vocabulary = decontamination.Vocabulary(items)
    search = decontamination.ItemSearch(items, vocabulary, rng.normal(size=(len(vocabulary.place), 8)))
    known = rng.integers(0, len(vocabulary.place), 200).astype(np.int32)
    first, which = rng.integers(0, 200, 50), rng.integers(0, 3, 50)
    last = np.minimum(200, first + rng.integers(0, 40, 50))
    held = [np.isin(vocabulary.known(items[i][1])[1], known[a:b]).sum() for i, a, b in zip(which, first, last)]
    assert search._held(known, which, first, last).tolist() == held
