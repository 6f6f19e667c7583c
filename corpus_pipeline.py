"""From raw documents to packed training sequences.

Each stage reads the table its predecessor wrote; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language, mixing, packing, similarity
from shelfwise.llm.queries import tokenizer_file
from shelfwise.llm.storage import free_name, stored, table


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are written in.

    Without labelled text there is nothing to compare with, so only documents without letters go.
    """
    model = language.learn(docs)
    if not model.masks.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    out = free_name(docs, "language")
    return language.identify(docs, model, out=out).where(F.col(out)["score"] > 0).drop(out)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, null last.

    Rows are told apart by a number of their own, as ids can repeat or be missing. It is
    stored with them, so that it stays the same whenever they are read.
    """
    row = free_name(docs, "row_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    numbered = rows.select(F.col(row).alias("row"), "doc_id", "text")
    groups = similarity.link_similar(numbered, key="row", width=5, percent=80)
    members = stored(groups.join(numbered.select("row", "doc_id"), "row"), "near-copies")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = members.groupBy("component_id").agg(F.min(place)["row"].alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = members.join(kept, "component_id").where("row <> kept").select(F.col("row").alias(row))
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source at its target weight: some documents go, some come twice, a few are cut."""
    out = free_name(docs, "mix")
    return mixing.taken_documents(mixing.mix(docs, out=out), out=out)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", identified_languages),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", weighted_mix),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
