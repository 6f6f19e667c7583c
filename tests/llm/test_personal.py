"""Personal data: patterns against their plain form, and the field against sums over all labellings.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from shelfwise.llm import personal, queries, skipchain

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for i, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and personal.luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), i, m.end()))
    return sorted(found)


PIECES = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "256", "007", "x.y@b-c.de", "+1 (310) 555-4510", "4539 1488 0343 6467", "10.0.0.1", "\n"]


def test_patterns_equal_their_plain_form():
    rng = random.Random(8)
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 14)))
        assert personal.written_out(text) == plain_spans(text), text


def test_long_texts_without_spaces_take_little_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        personal.tokenise(text)


def test_messages_give_exact_probabilities_without_loops():
    rng = np.random.default_rng(9)
    field = skipchain.Field(rng.normal(size=(10, 3)), rng.normal(size=(2, 3, 3)))
    ties = np.array([(0, 1, 0), (1, 2, 0), (0, 3, 1), (5, 3, 1)])
    tokens = skipchain.Tokens(rng.integers(0, 10, (6, 2)), np.array([-1, -1, -1, -1, -1, 2]), ties)
    alone = field.weights[tokens.features].sum(axis=1) + np.log([1, skipchain.RARE, skipchain.RARE])
    total = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        if labels[5] == 2:
            score = alone[range(6), labels].sum() + sum(field.pairs[k, labels[a], labels[b]] for a, b, k in ties)
            total[range(6), labels] += np.exp(score)
    assert np.abs(field.probabilities(tokens) - total / total.sum(axis=1, keepdims=True)).max() < 1e-3


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with one entity each, and ones that hold plain numbers only."""
    rng = random.Random(10)
    digit = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    texts = [f"call us at +1 ({digit(3)}) 555-{digit(4)} or write to team.{digit(2)}@mail.example.com" for _ in range(60)]
    texts += [f"in {digit(4)} we sold {digit(3)} items of type {digit(16)} at {digit(2)} %" for _ in range(60)]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    rows += [(200, None, None), (201, "", None), (202, "no numbers", None), rows[3]]
    rows += [(300, "é😀 dial +1 (310) 555-4510 today. " + "word " * 500 + "Again: 310-555-4510, not 310-555-9999 and not 2024.", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(3)


def test_an_entity_is_found_in_every_form_it_takes(docs):
    field = personal.learn_field(docs)
    out = personal.find_personal_data(docs, field)
    assert out.columns == [*docs.columns, "personal"]
    rows = {r["doc_id"]: r for r in out.collect()}
    text = rows[300]["text"]
    found = [(s["kind"], text[s["start"] : s["end"]], s["written_out"]) for s in rows[300]["personal"]]
    assert found == [("phone", "+1 (310) 555-4510", True), ("phone", "310-555-4510", False)]
    assert all(rows[i]["personal"] == [] for i in (200, 201, 202))
    for i in range(60, 120):
        assert all(s["written_out"] for s in rows[i]["personal"])


def test_query_keeps_what_is_written_out(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.personal_data(spark, scratch).collect()
    assert len(rows) == docs.count()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        line = ",".join(f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in personal.KINDS] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert set(filter(None, line.split(","))) <= set(r["spans"].split(","))


def test_nothing_to_learn_from(docs):
    none = docs.limit(0)
    assert personal.find_personal_data(none, personal.learn_field(none)).count() == 0
    plain = docs.where("doc_id = 202")
    assert personal.find_personal_data(plain, personal.learn_field(plain)).first()["personal"] == []
