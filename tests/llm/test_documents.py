"""Corpus operators on documents, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language, mixing, mixmodel, packing, scoring, similarity, words

SCHEMA = "doc_id long, text string, lang string, source string, mix string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "tu") for b in ("", "da", "s", "vor", "ne")]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, repeats, nulls, empty, very short and very long ones, and a clashing column name."""
    rng = random.Random(3)
    rows, last = [], ["ka"]
    for i in range(120):
        words = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 120))]
        if i % 3 == 1:
            words = [w if rng.random() > 0.02 else "CHANGED" for w in last]
        last = words
        rows.append((i, " \t".join(words), "xy"[i % 2], ("b", "a", None)[i % 3], "own"))
    rows += [(200, None, None, "a", None), (201, "", "x", "b", None), (202, " \n ", "x", None, None), (203, "ka", "x", "c", None), (204, "KA", "x", "c", None)]
    rows += [(205, "lo " * 30_000, "y", "a", None), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_groups_equal_those_of_comparing_all_pairs(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split()) for r in docs.collect()]
    sets = {i: {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set() for i, w in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in ((a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])):
            group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = [tuple(r) for r in similarity.link_similar(docs, width=4, percent=85).collect()]
    assert sorted(found) == sorted((i, len(sets[i]), group[i]) for i, _ in rows)


def test_frequent_shingles_still_meet(spark):
    """Sets made of frequent shingles alone are indexed in pairs; similar ones share at least one."""
    rng = np.random.default_rng(1)
    frequent = np.ones(similarity.COUNTERS, bool)
    for size in [*range(1, 80), 127, 128, 500]:
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        other = one[similarity.allowed_misses(size, 85) :]
        assert set(similarity.signatures(one, frequent, 85)) & set(similarity.signatures(other, frequent, 85))


def test_coarse_counts_never_hide_shared_shingles():
    """Also between sets with different numbers of cells; large unrelated sets are told apart."""
    rng = np.random.default_rng(2)
    pool = np.unique(rng.integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2))
    sets = [pool[:5000], pool[1000:5100], pool[4000:4300], pool[4100:4101], pool[6000:11_000], np.zeros(0, np.uint64), np.arange(300, dtype=np.uint64)]
    pairs = [(a, b) for a in sets for b in sets]
    most = similarity.most_common(*([similarity._coarse(x) for x in side] for side in zip(*pairs)))
    assert all(m >= len(np.intersect1d(a, b)) for m, (a, b) in zip(most, pairs))
    assert most[4] < 0.85 * 5000
    assert not len(similarity.most_common([], []))


def test_a_mix_needs_no_python_workers(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "repeat('ka lo ', 40) as text", "string(id % 2) as source")
    plan = mixing.mix(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" in plan and "LogicalRDD" not in plan


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix(docs, out="mix").select("source", "text", "mix.*").collect()
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode().split()) and 0 <= r["taken"] <= 2 * r["size"]
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    wanted = mixing.targets(sizes)
    assert sum(wanted.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - wanted[s]) <= 128 for s in sizes)
    text = mixing.taken_documents(mixing.mix(docs, out="_m"), out="_m")
    assert text.columns == docs.columns
    assert text.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(taken.values())


def test_targets_stop_at_twice_the_source():
    assert mixing.targets({"a": 100, "b": 10_000, None: 0}) == {"a": 200.0, "b": 14950.0, None: 0.0}


def test_blocks_go_to_the_highest_quotients():
    rng = random.Random(12)
    for _ in range(200):
        wanted = [rng.choice((0, 1, 1, 5, rng.random() * 1000)) for _ in range(rng.randrange(1, 7))]
        blocks, given = rng.randrange(0, 90), [0] * len(wanted)
        for _ in range(blocks if sum(wanted) else 0):
            given[max(range(len(wanted)), key=lambda i: (wanted[i] / (given[i] + 0.5), -i))] += 1
        assert mixing.apportion(wanted, blocks) == given


def test_every_shard_gets_its_quota(spark):
    rows = [(i, "w " * 8, "abc"[i % 3]) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=8, shards=10)
    taken = mixing.taken_documents(mixed, shard="shard").groupBy("source", "shard").count().collect()
    found = {(r["source"], r["shard"]): r["count"] for r in taken}
    wanted = mixing.targets({s: 8000 for s in "abc"})
    for source, ends in zip("abc", mixing.shard_quotas(list(wanted.values()), 4500, 10)):
        assert [found[source, k] for k in range(10)] == np.diff(ends, prepend=0).tolist()


def test_packed_pieces_put_documents_together_again(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).collect()
    filled: dict[int, list] = {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"] > 0
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert len(filled) <= 1.02 * sum(p["length"] for p in pieces) / 2048 + 1
    whole: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(whole.get(p["doc_id"], b"")) == 4 * p["start"]
        whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + p["ids"]
    for r in docs.dropDuplicates(["doc_id"]).collect():
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        assert whole[r["doc_id"]] == np.array(ids, "<u4").tobytes()


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    even = F.col("doc_id") % 2 == 0
    found = language.identify(docs.where(~even), language.learn(docs.where(even)))
    right = found.agg(F.avg((F.col("lang") == F.col("language.lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    model = language.learn(spark.createDataFrame([("the thing", "en"), ("ein Ding", "de"), (None, "fr"), ("?", None)], "text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("the",), ("ДДД",)], "text string")
    rows = [tuple(r["language"]) for r in language.identify(odd, model).collect()]
    assert rows[:3] == [("und", 0.0)] * 3 and rows[3] == ("en", 1.0) and rows[4][0] in model.languages
    nothing = language.learn(odd.limit(0).withColumn("lang", F.lit("en")))
    assert {r["language"]["lang"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_scores_follow_the_counts(docs):
    training = F.col("doc_id") % 4 != 0
    rows = scoring.score_texts(docs, training).collect()
    tokens = [(r["doc_id"], [*(r["text"] or "").encode().lower().split(), None]) for r in docs.collect()]
    counts = Counter(t for i, text in tokens if i % 4 for t in text)
    n, v = sum(counts.values()), len(counts)
    expected = sorted((i, len(t), sum(counts[w] > 0 for w in t), round(sum(log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), 4)) for i, t in tokens)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in rows) == expected
    assert {r["train_tokens"] for r in rows} == {n}
    assert all(r["score"] < 0 for r in rows)
    held_out = [r for r in rows if not r["training"] and r["n_tokens"] > 20]
    assert np.mean([r["bits_per_byte"] for r in held_out]) < 5


@pytest.mark.parametrize("job", [similarity.link_similar, lambda d: scoring.score_texts(d, F.lit(True)), mixing.mix, lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_an_empty_table_gives_an_empty_result(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_scores_use_the_words_before(spark):
    """Made-up texts that each follow one fixed order of words, from a random place on."""
    rng = random.Random(5)
    cycle = [f"w{i}" for i in range(50)]
    texts = [(cycle * 3)[at : at + 60] for at in (rng.randrange(50) for _ in range(60))]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts[:10])]
    found = {r["doc_id"]: r["score"] for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(10, 99)).collect()}
    assert all(found[i] > found[100 + i] / 3 for i in range(10))


def test_weights_adapt_within_a_text():
    """The prediction that was right so far gains weight, so a text twice as long costs less than twice as much."""
    found = np.tile([0.5, 0.01], (300, 1))
    once, twice = mixmodel.read_texts(found, np.full((300, 2), 0.5), np.array([100, 200]))
    assert 2 * once < twice < 0 and once > 100 * np.log10(0.255)


def test_more_training_text_improves_held_out_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 10 == 0
    score = lambda training: scoring.score_texts(docs, ~held_out & training).where("doc_id % 10 = 0").agg(F.sum("score")).first()[0]
    assert score(F.col("doc_id") % 10 == 1) < score(F.col("doc_id") % 10 < 4) < score(F.lit(True))


def test_fitting_weights_needs_less_memory_than_the_predictions():
    rng = np.random.default_rng(3)
    found, kind = rng.random((1_000_000, 6)), rng.integers(0, mixmodel.WORD_SHAPE[0], 1_000_000)
    tracemalloc.start()
    fitted = mixmodel.fit(found, kind, mixmodel.WORD_SHAPE)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert round(fitted.sum()) == len(found)
    assert peak < found.nbytes


def test_slices_of_a_group_name_the_same_sequences(docs, monkeypatch):
    texts = pa.array([r["text"] for r in docs.collect()], pa.string())
    whole = scoring.Group(texts)
    monkeypatch.setattr(scoring, "SLICE", 1000)
    sliced = scoring.Group(texts)
    assert len(sliced.slices) > len(whole.slices) == 1
    assert sliced.names.tolist() == whole.names.tolist() and sliced.sizes.tolist() == whole.sizes.tolist()
    names = lambda group: np.concatenate([group.names[at][where] for at, where in group.places], axis=1)
    assert (names(sliced) == names(whole)).all()


def test_packed_numbers_come_back_and_take_little_room():
    rng = np.random.default_rng(4)
    counts = np.where(rng.random(100_000) < 0.95, 1, rng.integers(0, 200, 100_000)).astype(np.uint64)
    assert len(scoring.pack(counts)) < len(counts) / 3
    for values in (counts, counts[:0], np.array([0, 2**63], np.uint64)):
        assert scoring.unpack(scoring.pack(values)).tolist() == values.tolist()


@pytest.mark.parametrize("most", [60, 1 << 62])
def test_equal_keys_get_one_number(most):
    keys = np.random.default_rng(6).integers(0, 60, 1000)
    numbers, first = words.numbered(keys, most)
    assert (keys[first][numbers] == keys).all() and len(first) == len(set(keys.tolist()))
    assert all(keys[:at].tolist().count(keys[at]) == 0 for at in first)
    assert [len(part) for part in words.numbered(keys[:0], most)] == [0, 0]


def test_names_are_found_in_a_sorted_table():
    rng = np.random.default_rng(8)
    table = np.append(np.unique(rng.integers(0, 1 << 48, 5000)), 1 << 48).astype(np.uint64)
    names = np.concatenate([table[:-1], rng.integers(0, 1 << 48, 5000).astype(np.uint64)])
    assert (words.finder(table)(names) == np.searchsorted(table, names)).all()
    assert words.finder(table[-1:])(names).tolist() == [0] * len(names)


def test_scoring_shuffles_texts_and_answers_once(spark, monkeypatch):
    frames = {}
    monkeypatch.setattr(scoring, "stored", lambda df, name: frames.setdefault(name, df))
    texts = ["The sun rose over the sea", "the sun set", None, "", "\n", "the sun set"]
    docs = spark.createDataFrame([(i % 5, t) for i, t in enumerate(texts)] + [(None, "the sea")], "doc_id long, text string")
    scoring.score_texts(docs, F.col("doc_id") != 1)
    scored = frames["text-scores"]
    found = sorted((r["key"] is None, r["key"] or 0, r["n_tokens"], r["training"]) for r in scored.collect())
    assert found == [(False, 0, 4, True), (False, 0, 7, True), (False, 1, 4, False), (False, 2, 1, True), (False, 3, 1, True), (False, 4, 1, True), (True, 0, 3, False)]
    plan = scored._jdf.queryExecution().executedPlan().toString()
    # A plan may print a subquery twice.
    reused = Counter(kind for _, kind in set(re.findall(r"ReusedExchange \[(run#\w+), (key|part)", plan)))
    assert reused == {"key": 2, "part": 1}


def test_each_group_asks_for_the_first_range_of_names():
    names = np.array([(1 << 48) - 2], np.uint64)
    asked = scoring.requests(7, names, np.array([5]), 4)
    assert asked["part"].to_pylist() == [0, 3]
    assert [scoring.unpack(a).tolist() for a in asked["amounts"].to_pylist()] == [[], [5]]
