"""Periodic runs against a plain search over all periods, and whitening against exact arithmetic."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from shelfwise.llm import periods, whitening
from shelfwise.llm.queries import run_digests
from shelfwise.llm.suffixtree import CommonPrefixes, SuffixTree


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng: random.Random, kinds: int) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randrange(24, 140):
        words += [rng.randint(1, kinds) for _ in range(rng.randint(1, 12))] * rng.choice((1, 1, 2, 4, 6))
    return words


def test_runs_of_numbers_equal_a_plain_search():
    rng = random.Random(4)
    for i in range(300):
        words = periodic_words(rng, 1 + i % 5)
        assert list(map(tuple, periods.find_runs(np.array(words)).tolist())) == plain_runs(words)


def test_common_prefixes_of_all_suffixes():
    rng = random.Random(5)
    for kinds in (1, 2, 4):
        words = periodic_words(rng, kinds)
        a, b = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]).T
        for i, j, n in zip(a.tolist(), b.tolist(), CommonPrefixes(SuffixTree(words))(a, b).tolist()):
            most = len(words) - max(i, j)
            assert words[i : i + n] == words[j : j + n] and (n == most or words[i + n] != words[j + n])


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts with many runs, among ordinary, null, empty, short and long ones; a column has a clashing name."""
    rng = random.Random(6)
    spaces = (" ", "\n", " \t ", "\x0b")
    rows = [(i, "".join(f"w{w}" + rng.choice(spaces) for w in periodic_words(rng, 2 + i % 4)), "own") for i in range(80)]
    rows += [(i, " ".join(str(rng.randrange(50)) for _ in range(300)), "own") for i in range(80, 100)]
    rows += [(200, None, None), (201, "", None), (202, " \n", None), (203, "A a " * 12, None), (204, "a " * 23, None), (205, " x é " * 9_000, None), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)


def test_digests_of_runs_equal_a_plain_search(texts):
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for row in texts.collect():
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        found = [(0, len(words), 2)] if row["doc_id"] == 205 else plain_runs(words)
        repeats = {i for start, n, q in found for i in range(start + q, start + n)}
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        most = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in found)
        expected.append((row["doc_id"], len(found), *most, digest(lines), digest(" ".join(w for i, w in enumerate(words) if i not in repeats))))
    assert sorted(map(tuple, run_digests(texts).collect())) == sorted(expected)


def test_other_columns_and_empty_tables_stay(texts):
    out = periods.collapse_runs(texts)
    assert out.columns == [*texts.columns, "periodic"] and {r["runs"] for r in out.collect()} == {"own", None}
    assert periods.collapse_runs(texts.limit(0)).count() == 0


def test_whitening_equals_exact_covariances(spark):
    rng = np.random.default_rng(7)
    mixed = rng.normal(size=(300, 6)) @ np.diag([30, 10, 3, 1, 0.3, 0]) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "own") for i, v in enumerate(mixed.astype(np.float32))]
    rows += [(900, None, "own"), (901, [1.0] * 5 + [float("inf")], "own"), (902, [None] * 6, "own"), (903, [], "own"), (904, [1.0, 2.0], "own"), rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(3)
    out = whitening.whiten(vectors, components=4, offset=1_000_000)
    assert out.columns == [*vectors.columns, "whitened"]
    found = out.collect()
    white = {r["vec_id"]: r["whitened"] for r in found}
    assert len(found) == len(rows) and white[900] is white[901] is white[902] is None
    assert white[903]["components"] == white[904]["components"] == [] and white[904]["n"] == 1
    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v, _ in [*rows[:300], rows[5]]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums)] for v in x])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for i, v in enumerate(x[:300]):
        assert (white[i]["n"], white[i]["deviation"]) == (n, sum((n * a - s) ** 2 for a, s in zip(v, sums)))
    got = np.array([[c["value"] for c in white[i]["components"]] for i in range(300)])
    expected = centred[:300] @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-6 and np.abs(got * np.sign(got[0] * expected[0]) - expected).max() < 1e-6
    assert np.allclose([c["explained"] for c in white[0]["components"]], values[::-1][:4] / values.sum(), rtol=1e-9)
    assert white[0]["identity_error"] < 1e-9


def test_whitening_of_little_data(spark):
    rows = [(i, [1.0, 2.0, 3.0 + (i == 0)]) for i in range(5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    white = [r["whitened"]["components"] for r in whitening.whiten(vectors).collect()]
    assert sorted(round(c[0]["value"], 9) for c in white) == [-0.5] * 4 + [2.0] and {len(c) for c in white} == {1}
    assert {len(r["whitened"]["components"]) for r in whitening.whiten(vectors.where("vec_id > 0")).collect()} == {0}
    assert whitening.whiten(vectors.limit(0)).count() == 0
