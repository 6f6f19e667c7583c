"""Language identification with one bit-sliced Bloom filter for all languages.

The filter is a table of bit masks, one bit per language. A character
trigram sets its language's bit at a few hashed slots; the AND of the masks at
those slots names every language that has the trigram, in one look-up. A
text's trigrams are counted per language, the counts are corrected for the
filter's false positives, and the language with the highest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.words import decoded, runs, scramble

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[slot, i]`` holds the bits of languages 64*i to 64*i + 63."""

    languages: list[str]
    masks: np.ndarray
    hashes: int

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that a trigram it lacks seems present."""
        filled = [np.count_nonzero(self.bit(self.masks, i)) / len(self.masks) for i in range(len(self.languages))]
        return np.array(filled) ** self.hashes

    @staticmethod
    def bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram offsets per text and a 64-bit hash per trigram.

    Trigrams are three neighbouring characters of the lower-case text around a
    letter; whatever is no letter counts as a word edge.
    """
    lowered = [t.lower() + "\n" for t in decoded(texts)]
    ends = np.cumsum([0, *map(len, lowered)])
    codes = np.frombuffer(("\n" + "".join(lowered)).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    middle = np.flatnonzero(letter)
    grams = codes[middle - 1] | codes[middle] << np.uint64(21) | codes[middle + 1] << np.uint64(42)
    return np.searchsorted(middle - 1, ends), scramble(grams)


def _slots(grams: np.ndarray, hashes: int, size: int) -> list[np.ndarray]:
    step = (grams >> np.uint64(32)) | np.uint64(1)
    return [((grams + np.uint64(i) * step) % np.uint64(size)).astype(np.int64) for i in range(hashes)]


def learn(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_texts: int = 2000,
    slots_each: int = 16,
    hashes: int = 3,
    contrast: float = 4.0,
) -> LanguageFilter:
    """Fit the filter on labelled texts.

    About ``max_texts`` distinct texts per language are used, chosen by the
    hash of the text. A language has a trigram if no other language uses it
    more than ``contrast`` times as often, which keeps quotations and mislabelled
    texts out. The filter has at least ``slots_each`` slots for each trigram of the language with
    most of them, so its size follows from what the sampled texts hold, not from the
    corpus. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("h", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not counts:
        return LanguageFilter([], np.zeros((1, 1), np.uint64), hashes)
    chance = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, max_texts / max(n, 1)))])
    sample = rows.where(F.pmod("h", F.lit(1_000_003)) < chance[F.col("lang")] * 1_000_003).dropDuplicates(["lang", "h"])

    def count(batches):
        for batch in batches:
            start = 0
            for run in runs(batch["text"]):
                names, code = np.unique(batch["lang"].slice(start, len(run)).to_pylist(), return_inverse=True)
                start += len(run)
                offsets, grams = trigrams(run)
                owner = np.repeat(code.astype(np.int32), np.diff(offsets))
                for i, lang in enumerate(names.tolist()):
                    found, n = np.unique(grams[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                    )

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    highest = F.max("share").over(Window.partitionBy("gram"))
    grams = grams.withColumn("share", share).withColumn("highest", highest).where(F.col("share") * contrast >= F.col("highest"))
    known = grams.select("lang", "gram").toPandas()
    languages = sorted(counts)
    slots = 1 << int(slots_each * known["lang"].value_counts().max() if len(known) else 1).bit_length()
    masks = np.zeros((slots, (len(languages) + 63) // 64), np.uint64)
    for i, lang in enumerate(languages):
        for at in _slots(known["gram"][known["lang"] == lang].to_numpy(np.int64).view(np.uint64), hashes, slots):
            masks[at, i // 64] |= np.uint64(1 << i % 64)
    return LanguageFilter(languages, masks, hashes)


def predict(texts: pa.Array, model: LanguageFilter, false_positives: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; see ``identify``."""
    names, scores = [], []
    for run in runs(texts):
        offsets, grams = trigrams(run)
        total = np.diff(offsets)
        known = model.masks[(at := _slots(grams, model.hashes, len(model.masks)))[0]]
        for other in at[1:]:
            known = known & model.masks[other]
        shares = np.zeros((len(run), max(1, len(model.languages))))
        for i in range(len(model.languages)):
            hits = np.concatenate([[0], np.cumsum(LanguageFilter.bit(known, i), dtype=np.int64)])
            share = (hits[offsets[1:]] - hits[offsets[:-1]]) / np.maximum(total, 1)
            shares[:, i] = np.maximum(0, share - false_positives[i]) / (1 - false_positives[i])
        best = shares.argmax(axis=1)
        scores.append(shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12))
        names += [model.languages[b] if n and model.languages else UNDETERMINED for b, n in zip(best, total)]
        scores[-1][(total == 0) | (not model.languages)] = 0.0
    return names, np.concatenate(scores) if scores else np.zeros(0)


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct column ``out`` with ``lang`` and ``score`` (0 to 1) to every row.

    ``lang`` is a language of the model, or ``und`` where the text is null or
    has no letter (score 0). The score is the best language's part of all
    languages' shares; 0 means that no trigram was known. Ties go to the first
    language by name. A column called ``out`` is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.false_positives()))

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = predict(texts, *shared.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(out, language(F.col(text)))
