"""The corpus operators applied to whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import archive, chat, language, mixing, neighbours, packing, pagetext, periods, personal, scoring, similarity, topk, whitening
from shelfwise.llm.storage import table
from shelfwise.session import fresh_dir


def fold(key: str, folds: int) -> Column:
    """A fixed random fold of each row, from the checksum of its key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, grouped."""
    return neighbours.link_vectors(table(spark, folder, "embeddings"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    path = fresh_dir(spark, "corpus/archives")
    archive.write_archives(table(spark, folder, "pages"), path)
    return archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources at their target weights takes of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", *(F.col("mix")[c].alias(c) for c in ("size", "source_size", "target", "taken")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of four-word shingles are at least 85 % similar, grouped."""
    return similarity.link_similar(table(spark, folder, "documents"), width=4, percent=85)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = pagetext.main_text(table(spark, folder, "pages").select("page_id", "url", "html"), out="main_text")
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the result."""
    chats = chat.read_chats(chat.format_chats(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        digest(loss).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    scores = scoring.score_texts(table(spark, folder, "documents"), fold("doc_id", 10) != 0)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file()).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(fold("doc_id", 3) != 1))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding."""
    return topk.top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    vectors = whitening.whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"), out="white", offset=1_000_000)
    each = vectors.where("white is not null").select("vec_id", "white", F.posexplode("white.components").alias("place", "part"))
    return each.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "white.n", "white.deviation",
        F.col("part.value").alias("whitened"), "part.explained", "white.identity_error",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Describe the periodic runs of documents: their number, the one with most periods, and digests of all and of the text left."""
    found = periods.collapse_runs(docs.select("doc_id", "text"), out="periodic").select("doc_id", "periodic.runs", "periodic.collapsed")
    # Two different quotients of numbers this small never round to the same double.
    by_exponent = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r["length"].alias("length"))
    most = F.array_max(F.transform("runs", by_exponent))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.first")).alias("start"), "most.length", (-F.col("most.short")).alias("period"),
        F.expr("1000 * most.length div -most.short").alias("exponent_milli"),
        digest(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind is written out, and where all of it stands."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.learn_field(docs), out="spans")
    written = F.filter("spans", lambda s: s["written_out"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(written, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(joined(written).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
