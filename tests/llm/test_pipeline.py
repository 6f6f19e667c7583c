"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import storage

SCHEMA = "doc_id long, text string, lang string"


def test_documents_in_no_known_language_go(spark):
    rows = [(1, "the thing and the other", "en"), (2, "ein Ding und noch eins", "de"), (3, "the other", None), (4, "ДДД ЖЖЖ", None), (5, "12 !", "en"), (6, None, "de")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = lambda d: sorted(r["doc_id"] for r in corpus_pipeline.identified_languages(spark, d, "").collect())
    assert kept(docs) == [1, 2, 3]
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [1, 2, 3, 4]


def test_one_row_of_each_group_of_copies_stays(spark):
    """Also where copies share an id or have none, and where a copy shares its id with another text."""
    text = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["b"]), (None, text["b"]), (2, text["a"]), (2, text["c"]), (None, text["d"]), (9, text["d"]), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, text["a"]), (None, text["b"]), (2, text["c"]), (9, text["d"]), (5, None), (5, None)], key=str)


def test_the_whole_pipeline(spark, scratch):
    """Also with columns named like those that the stages add for themselves."""
    words = "the sun and the moon stand over a house by the sea where old people tell long stories".split()
    rows = [(i, " ".join(words[(i * j + j * j) % len(words)] + str(i % 90) for j in range(40)), "en", "ab"[i % 2], "own", "own", 1.5) for i in range(180)]
    rows += [(500, "12 34 !", "en", "a", "own", "own", None), (501, None, "en", "a", "own", "own", None)]
    schema = "doc_id long, text string, lang string, source string, language string, mix string, row_number double"
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = storage.stored(stage(spark, docs, ""), "stage")
        assert kept.schema == docs.schema and {r["mix"] for r in kept.select("mix").collect()} == {"own"}, name
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} <= set(range(90))  # copies and texts without letters are gone
    assert all(r["offset"] + r["length"] <= 2048 for r in pieces)
    # Both sources hold as many words, so the larger weight is full at twice its source: two thirds of the mix.
    taken = [sum(r["length"] for r in pieces if r["doc_id"] % 2 == side) for side in (0, 1)]
    assert 1.5 < taken[0] / taken[1] < 3
