"""The training-data operators on small rows with odd values, against brute-force versions.

All texts, turns and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import bpe_tree, chat, entrypoints, mixing, neardup_texts, neardup_vectors, quality, token_counts, topk, toxicity, warc
from meterline.llm.pieces import load_tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENT = "doc_id long, text string, source string, id string, score string"
ODD_TEXTS = [None, "", "  \n", "it's 'tis", "a<|endoftext|> b", "½ ² _a_ \x1c x\x85y", "日本語 テスト", "ab" * 3000, "!?" * 900, "é x  \n\n y "]


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(k, t, source, "clash", "clash") for k, t in enumerate(texts)], DOCUMENT)


def _words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("bcdfg") + rng.choice("aeiou") + str(rng.randrange(1000)) for _ in range(n)]


def test_tokens_equal_the_library(spark):
    library = load_tokenizer(VOCABULARY)
    docs = _docs(spark, ODD_TEXTS)
    coded = {r.doc_id: r for r in bpe_tree.round_trip_digests(docs, VOCABULARY).collect()}
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, VOCABULARY).collect()}
    for k, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert coded[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        decoded = library.decode(ids, skip_special_tokens=False)
        assert coded[k].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), text
        assert (counts[k].n_tokens, counts[k].n_bytes) == (len(ids), len((text or "").encode())), text


def test_joined_leaves_equal_encoding_the_whole_piece():
    codec, rng = bpe_tree.Codec(VOCABULARY, leaf_chars=16), random.Random(3)
    for letters in ("abc", "etaoinshr", "aéñ", "!?.", "a"):
        piece = "".join(rng.choice(letters) for _ in range(500))
        assert codec.encode_long(piece).tolist() == codec.encoder.encode(piece).tolist()


def test_near_duplicate_texts_equal_brute_force(spark):
    base = _words(1, 120)
    texts = [" ".join(base), "\t".join(base).upper(), " ".join(base[:-6]), " ".join(base[20:]), " ".join(_words(2, 120)), None, "", "one two", "ONE\ntwo", "one"]
    for k in range(40):
        words = list(base)
        for at in random.Random(k).sample(range(120), k % 5 + 1):
            words[at] = f"w{k}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in neardup_texts.near_duplicates(_docs(spark, texts)).collect()}
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [found[k].component_id for k in range(len(texts))] == root


def test_one_document_of_a_group_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(_words(k, 60)) for k in (1, 2, 3))
    rows = [(3, a + " end"), (3, b), (2, a), (1, a), (1, a), (None, a), (None, c), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in entrypoints.distinct_documents(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, a), (3, b), (None, c), (4, None), (4, None)], key=str)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(int(i), (centres[i % 12] + rng.normal(size=16) * 0.02).tolist(), int(i % 3)) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    x = np.array([v for _, v, _ in rows[:201]])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([label for *_, label in rows[:201]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    found = {r.vec_id: r for r in neardup_vectors.near_duplicates(vectors).collect()}
    got, wanted = np.array([found[k].n_links for k in range(201)]), linked.sum(1) - 1
    assert (got <= wanted).all() and got.sum() >= 0.9 * wanted.sum() > 0
    smallest = linked.argmax(1)
    while (smallest != np.where(linked, smallest, 201).min(1)).any():
        smallest = np.where(linked, smallest, 201).min(1)
    assert [(found[k].component_id, found[k].kept) for k in range(201)] == [(r, r == k) for k, r in enumerate(smallest)]
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(201, 206))

    whole = np.floor(256 * np.vstack([x, np.zeros(16)]))
    ids = [*range(201), 202]
    expected = []
    for q in range(0, 201, 50):
        scores = sorted((-int(whole[q] @ whole[k]), ids[k]) for k in range(202) if ids[k] != q)[:5]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    best = topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5, block_rows=64)
    assert sorted(map(tuple, best.collect())) == expected


@pytest.mark.parametrize("axes", [1, 3, 40])
def test_best_pairs_equal_a_full_product(axes):
    rng = np.random.default_rng(axes)
    x = np.floor(rng.normal(size=(5_000, 40)) * 20)
    x[:, axes:] = 0
    x[3_000:3_050] = x[7]
    ids = rng.permutation(5_000)
    q, q_ids = x[:60], ids[:60]
    product = q @ x.T
    product[np.arange(60), np.arange(60)] = -np.inf
    expected = np.lexsort((np.broadcast_to(ids, product.shape), -product), axis=1)[:, :5]
    qi, xi, scores = topk.best_pairs(q, q_ids, x, ids, 5)
    assert (qi == np.repeat(np.arange(60), 5)).all() and (xi == expected.ravel()).all()
    assert (scores == product[qi, xi]).all()


def test_vectors_link_after_sharing_pivots(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1)[:, None] * x
    copies = 0.982 * x + math.sqrt(1 - 0.982**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = [(k, v, 0) for k, v in enumerate(np.vstack([x, copies]).tolist())]
    found = neardup_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert all(r.component_id in (r.vec_id, r.vec_id - 3_000) and r.n_links <= 1 for r in found)
    assert sum(r.n_links for r in found) >= 0.98 * 6_000


def test_vectors_of_rare_lengths_link_beyond_the_sample(spark):
    many = 3 * neardup_vectors.SAMPLE_ROWS
    parts = F.array(*(F.rand(k) - 0.5 for k in range(12)))
    common = spark.range(many).select(F.col("id").alias("vec_id"), parts.alias("embedding"), F.lit(0).alias("label"))
    pairs = [(many + 2 * width + k, [1.0] * (width - 1) + [1.0 + k / 100], 0) for width in range(2, 10) for k in (0, 1)]
    found = neardup_vectors.near_duplicates(common.union(spark.createDataFrame(pairs, common.schema)))
    rare = {r.vec_id: (r.n_links, r.component_id) for r in found.where(F.col("vec_id") >= many).collect()}
    assert rare == {k: (1, k - k % 2) for k, *_ in pairs}


def test_chat_examples_read_back(spark):
    marks = "\\### Assistant: </turn> \\b\\h ok"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (1, 3, "assistant", "fin"), (1, 4, "user", "tail"),
             (2, 0, None, "x: y"), (3, None, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.format_examples(rows)
    assert examples.where("conv_id = 1").count() == 3
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [t for t in turns if t[0] == conv]
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(own), len(loss))
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_mixing_reads_every_document_within_the_limit(spark):
    docs = _docs(spark, ["w " * 20] * 300, "large").union(_docs(spark, ["w " * 20] * 30, None).withColumn("doc_id", F.col("doc_id") + 1000))
    read = mixing.mix(docs, repetition_limit=1.5, block_tokens=200)
    counts = {r.source: (r.n, r.docs) for r in read.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert counts["large"] == (300, 300)
    assert counts[None][1] == 30 and 38 <= counts[None][0] <= 52
    even = mixing.mix(docs, None, target_entropy=math.log(2) - 1e-6, budget_tokens=4000, block_tokens=200)
    halves = {r["source"]: r["count"] for r in even.groupBy("source").count().collect()}
    assert abs(halves["large"] - 100) <= 25 and abs(halves[None] - 100) <= 25


def test_mixing_rejects_a_budget_beyond_the_limit(spark):
    docs = _docs(spark, ["w " * 10] * 20)
    assert mixing.mix(docs, repetition_limit=1.5, budget_tokens=300, block_tokens=10).count() > 20
    for limit, budget in ((1.5, 301), (0.5, None)):
        with pytest.raises(ValueError):
            mixing.mix(docs, repetition_limit=limit, budget_tokens=budget)


def test_mixed_documents_come_in_the_order_of_reading(spark):
    docs = _docs(spark, ["w " * 20] * 300, "large").union(_docs(spark, ["w " * 20] * 30, "small").withColumn("doc_id", F.col("doc_id") + 1000))
    mixed = entrypoints.mixed_documents(spark, docs, "")
    read = mixed.collect()
    small = [k for k, r in enumerate(read) if r.source == "small"]
    assert all(read[a].doc_id != read[b].doc_id for a, b in zip(small, small[1:]))
    assert sum(b - a > 1 for a, b in zip(small, small[1:])) >= 15
    coded = entrypoints.encoded_documents(spark, mixed, "").collect()
    assert sorted((r.position, r.epoch, r.doc_id) for r in coded) == sorted((r.position, r.epoch, r.doc_id) for r in read)


def test_audit_finds_changed_missing_and_surplus_records(spark):
    rows = [(k, f"http://x/{k}", None if k == 3 else "body " * (k % 50)) for k in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.record_hashes(pages, records_per_file=100)
    other = records.where("record_id != 7").withColumn("digest", F.when(F.col("record_id") == 150, "bad").otherwise(F.col("digest")))
    found = {(r.record_id, r.problem) for r in warc.audit(records, other).collect()}
    assert found == {(7, "missing"), (150, "changed")}
    assert warc.audit(records, records).count() == 0


def test_audit_finds_damage_that_moves_later_records(spark):
    rows = [(k, f"http://x/{k}", "body " * (k % 50 + 400)) for k in range(300)]
    # Made-up damage: one page lost, one cut short, one changed after them, one stored twice, one put in.
    damaged = [(k, url, {20: "body", 60: "BODY " * 410}.get(k, html)) for k, url, html in rows if k != 7]
    damaged += [rows[130], (150, "http://x/new", "new")]
    schema = "page_id long, url string, html string"
    one, other = (warc.record_hashes(spark.createDataFrame(side, schema), records_per_file=100) for side in (rows, damaged))
    found = warc.audit(one, other).collect()
    assert sorted((r.record_id, r.problem) for r in found) == [(7, "missing"), (20, "changed"), (60, "changed"), (130, "surplus"), (150, "surplus")]
    places = {(r.record_id, r.digest): r.offset for r in other.collect()}
    assert all(r.other_offset == places[r.record_id, r.other_digest] for r in found if r.problem == "changed")


def test_classifiers_on_held_out_rows(spark):
    texts, bad, toxic = [], [], []
    for k in range(600):
        words = _words(k, 60)
        bad.append(k % 4 == 0)
        toxic.append(k % 5 == 0)
        if toxic[-1]:
            words[30] = f"grumbo{k % 7}x"
        texts.append(" ".join(w.upper() + "!!" if bad[-1] else w for w in words))
    docs = _docs(spark, texts + [None, ""])
    labels = spark.createDataFrame([(k, int(not bad[k]), int(toxic[k])) for k in range(400)] + [(601, None, None)], "doc_id long, quality int, toxic int")
    statistics = quality.document_statistics(docs)
    good = {r.doc_id: r.score for r in quality.score(statistics, quality.train(statistics, labels, "quality")).collect()}
    harm = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert len(good) == len(harm) == 602 and all(0 <= s <= 1 for s in [*good.values(), *harm.values()])
    assert np.mean([(good[k] >= 0.3) != bad[k] for k in range(400, 600)]) > 0.95
    assert np.mean([(harm[k] >= 0.7) == toxic[k] for k in range(400, 600)]) > 0.95


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    statistics = quality.document_statistics(docs)
    for empty in (
        bpe_tree.encode_texts(docs, VOCABULARY), token_counts.count_tokens(docs, VOCABULARY), neardup_texts.near_duplicates(docs),
        mixing.mix(docs), quality.score(statistics, quality.train(statistics, labels, "quality")), toxicity.score(docs, toxicity.train(docs, labels)),
        neardup_vectors.near_duplicates(vectors), topk.top_k(vectors, F.lit(True), 5), chat.format_examples(turns),
        warc.audit(warc.record_hashes(pages), warc.record_hashes(pages)),
    ):
        assert empty.count() == 0


@pytest.mark.parametrize("n", [1, 7, 9, 60, 500, 5000])
def test_linked_sets_share_a_key(n):
    rng = np.random.default_rng(n)
    for _ in range(50):
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        lost, added = n // 8, (n - n // 8) // 8
        b = np.concatenate([a[lost:], rng.integers(0, 2**63, added).astype(np.uint64)])
        if 100 * (n - lost) >= 75 * (n + added):
            assert np.intersect1d(neardup_texts.text_keys(np.sort(a)), neardup_texts.text_keys(np.sort(b))).size
