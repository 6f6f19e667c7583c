"""Probabilities of texts under a language model trained on the corpus itself.

The counts of all word sequences stay distributed. Texts are read in groups of a few megabytes; a group
asks for the counts of its distinct sequences, and each range of sequence names is added up and
answered by a task of its own. A smoothed word frequency model serves as a baseline for the
context-mixing model of ``mixmodel``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import mixmodel as m
from shelfwise.llm.counters import SCHEMA, chunks, total
from shelfwise.llm.storage import stored
from shelfwise.llm.words import finder, numbered, runs, word_codes, word_hashes

#: Text bytes in a group, those of it worked on at a time, and words spelled at a time.
BYTES, SLICE, WORDS = 8_000_000, 1_000_000, 50_000


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, all lowest bytes first, after their width and number."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], width * n, "zstd"), np.uint8).reshape(width, n)
    result = np.zeros((n, 8), np.uint8)
    result[:, :width] = planes.T
    return result.reshape(-1).view("<u8")


class Texts:
    """Texts as streams of words, each ended by the empty word."""

    def __init__(self, texts: pa.Array) -> None:
        bounds, codes, words = word_codes(texts)
        self.words = pa.concat_arrays([words, pa.array([b""], pa.binary())])
        self.sizes = np.diff(bounds) + 1
        self.codes = np.insert(codes.astype(np.int64), bounds[1:], len(words))
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(len(self.codes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """Names of the distinct word sequences, and which of them end at each position, a row per length."""
        names = m.sequences(word_names(self.words)[self.codes], self.place, m.WORDS_BACK)
        names = names & ~np.uint64(1)
        names[0] |= np.uint64(1)  # marks single words
        found, where, n = [], np.empty(names.shape, np.int32), 0
        last, most = self.codes, len(self.words)
        for k, named in enumerate(names):
            if k:
                # A sequence is the one before it, if any, and its last word.
                before = np.append(0, last[:-1] + 1)
                before[self.place == 0] = 0
                last, most = before * len(self.words) + self.codes, (len(last) + 1) * len(self.words)
            last, first = numbered(last, most)
            found.append(named[first])
            where[k] = last + n
            n += len(first)
        return np.concatenate(found), where


class Group:
    """The texts of a group in slices, so that temporary arrays stay small, and the distinct sequence names of all."""

    def __init__(self, texts: pa.Array) -> None:
        self.slices = [Texts(run) for run in runs(texts, SLICE)]
        found = [part.sequences() for part in self.slices]
        self.names = ordered([distinct for distinct, _ in found])
        #: For each slice: where its distinct names are among all, and where those at each position are among the slice's.
        find = finder(self.names)
        self.places = [(find(distinct), where) for distinct, where in found]
        self.sizes = np.concatenate([np.zeros(0, np.int64), *[part.sizes for part in self.slices]])

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """One value per text, dealt to the slices."""
        return np.split(values, np.cumsum([len(part.sizes) for part in self.slices])[:-1])


def ordered(names: list[np.ndarray]) -> np.ndarray:
    """The distinct ones of all names, sorted; much faster here than np.unique, which hashes."""
    every = np.sort(np.concatenate([np.zeros(0, np.uint64), *names]))
    return every[np.append(True, every[1:] != every[:-1])[: len(every)]]


def word_names(words: pa.Array) -> np.ndarray:
    """A 64-bit name of each word; the empty word is the last one."""
    return np.append(word_hashes(words)[1], np.uint64(1))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` for all words of ``text``, with their number in the rows marked ``training``; the empty word counts ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for run in runs(batch["text"], BYTES):
                texts, training = Texts(run), batch["training"].slice(start, len(run)).to_numpy(zero_copy_only=False)
                n = np.bincount(texts.codes, training[texts.owner], len(texts.words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([texts.words, pa.array(n)], ["word", "n"])
                start += len(run)

    return texts.select("text", "training").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spell(words: DataFrame, ranges: int) -> DataFrame:
    """The spelling's probability of each of the ``words``, as rows that ``answered`` takes.

    Each training word counts once, as a new word is more like the many rare ones than like the few frequent ones. The
    table of byte sequences is as large as there are distinct ones.
    """
    spark = words.sparkSession

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), WORDS):
                yield batch["word"].slice(start, WORDS).to_pylist(), batch["n"].slice(start, WORDS).to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, _ in parts(batches):
            found, n = np.unique(m.spelled(names)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["name", "n"])

    known = words.where("n > 0")
    table = known.mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).toArrow()
    names, n = table["name"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(names)
    streams, symbols = known.agg(F.count("*"), F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()
    shared = spark.sparkContext.broadcast((np.append(names[order], 1 << 48).view(np.uint64), np.append(n[order], 0)))

    def predictions(find: Callable[[np.ndarray], np.ndarray], words: list[bytes], n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, place, owner = m.spelled(words)
        at = np.stack([find(k) for k in names])
        counts = np.where(shared.value[0][at] == names, shared.value[1][at], 0)
        # A training word is spelled as if it were new; all its sequences are in the table.
        counted = (n > 0).astype(np.int64)[owner]
        counts -= np.stack([m.repeats(k, owner)[1] for k in at]) * counted
        found, kind = m.shares(counts, place, streams - counted, symbols - np.bincount(owner)[owner] * counted, np.full(len(place), 1 / 257))
        return np.stack(found).T, kind, owner

    def adjust(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, find = np.zeros(m.BYTE_SHAPE), finder(shared.value[0])
        for part in parts(batches):
            result += m.fit(*predictions(find, *part)[:2], m.BYTE_SHAPE)
        yield from chunks(result.reshape(-1))

    mix = m.weights(total(known.mapInArrow(adjust, SCHEMA), int(np.prod(m.BYTE_SHAPE)), np.float64, np.float64).reshape(m.BYTE_SHAPE))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(shared.value[0])
        for words, n in parts(batches):
            found, kind, owner = predictions(find, words, n)
            cost = -np.bincount(owner, np.log10(sum(p * w[kind] for p, w in zip(found.T, mix.T.copy()))), len(words))
            full = np.array([len(w) > 0 for w in words])
            hashes = np.ones(len(words), np.uint64)
            hashes[full] = word_hashes(pa.array(words, pa.binary()))[1]
            names = m.sequences(hashes, np.zeros(len(words), np.int64), 0)[0] | np.uint64(1)
            order = np.argsort(names)
            yield requests(-1, names[order], np.round(cost[order] * 1e6).astype(np.int64), ranges)

    return words.mapInArrow(score, REQUEST)


REQUEST = "part int, run long, names binary, amounts binary"


def requests(run: int, names: np.ndarray, amounts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Sorted ``names`` with their ``amounts``, a row per range of names that has any, and always one for the first.

    Ranges start at even names, so differences keep the mark of single words.
    """
    low = np.array([(i << 48) // ranges & ~1 for i in range(ranges)], np.uint64)
    edges = np.append(np.searchsorted(names, low), len(names))
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if b > a or i == 0]
    packed = [pack(np.diff(names[a:b], prepend=low[i])) for i, a, b in rows]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _, _ in rows], pa.int32()), pa.array([run] * len(rows), pa.int64()), pa.array(packed, pa.binary()), pa.array([pack(amounts[a:b]) for _, a, b in rows], pa.binary())],
        ["part", "run", "names", "amounts"],
    )


def answered(asked: DataFrame) -> DataFrame:
    """``(run, part, counts, spelling)``: for each request the sums over all requests, and the spelling of its single words."""

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        run, names = rows["run"].to_numpy(), [np.cumsum(unpack(n), dtype=np.uint64) for n in rows["names"].to_pylist()]
        distinct = ordered(names)
        where = [np.searchsorted(distinct, n) for n in names]
        counts, spelling = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        for r, at, amounts in zip(run, where, rows["amounts"]):
            if r < 0:
                spelling[at] = unpack(amounts.as_py())
            else:
                counts[at] += unpack(amounts.as_py()).view(np.int64)
        single, out = (distinct & np.uint64(1)).astype(bool), [(r, at) for r, at in zip(run.tolist(), where) if r >= 0]
        return pa.table({
            "run": pa.array([r for r, _ in out], pa.int64()), "part": pa.array([key[0].as_py()] * len(out), pa.int32()),
            "counts": pa.array([pack(counts[at]) for _, at in out], pa.binary()), "spelling": pa.array([pack(spelling[at[single[at]]]) for _, at in out], pa.binary()),
        })

    return asked.groupBy("part").applyInArrow(answer, "run long, part int, counts binary, spelling binary")


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every text with a model of the rows for which ``training`` holds.

    Tokens are the text's words with A-Z in lower case, then one end. Returns a row per input row: ``key``,
    ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under the
    counts, each raised by 0.1), ``score`` (log10 probability under the mixing model of all other training texts) and ``bits_per_byte``. A
    null text is empty: its end alone. Without training rows both models know nothing but
    still score.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    size, trained_texts = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("training")).first()
    groups = size // BYTES + 1
    words = stored(count_words(rows), "word-counts")
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    divisor = np.log10(n + 0.1 * (v + 1))
    # A row's group follows from its content, so it is the same whenever the rows are read.
    grouped = rows.withColumn("run", F.pmod(F.xxhash64("key", "text"), F.lit(groups)))

    def ask(run: tuple, rows: pa.Table) -> pa.Table:
        group, training = Group(column(rows, "text")), column(rows, "training").to_numpy(zero_copy_only=False)
        amounts = np.zeros(len(group.names), np.int64)
        for part, (at, where), counted in zip(group.slices, group.places, group.split(training)):
            np.add.at(amounts, at, sum(np.bincount(w, counted[part.owner], len(at)) for w in where).astype(np.int64))
        return pa.Table.from_batches([requests(run[0].as_py(), group.names, amounts, groups)])

    asked = grouped.groupBy("run").applyInArrow(ask, REQUEST)
    answers = answered(asked.union(spell(words, groups))).repartition("run")

    def predictions(rows: pa.Table, answers: pa.Table) -> tuple[Group, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts, how often each word occurs in training, which words are part of it, all predictions and their classes."""
        group, answers = Group(column(rows, "text")), answers.sort_by("part")
        counts, spelling = (np.concatenate([unpack(a) for a in answers[c].to_pylist()]).view(np.int64) for c in ("counts", "spelling"))
        chance = np.zeros(len(counts))
        chance[(group.names & np.uint64(1)).astype(bool)] = np.maximum(10 ** (spelling / -1e6), 1e-300)
        size, end = int(group.sizes.sum()), 0
        seen, counted, found, kind = np.empty(size, np.int64), np.empty(size, bool), np.empty((m.WORD_SHAPE[1], size)).T, np.empty(size, np.int32)
        for part, (at, where), training in zip(group.slices, group.places, group.split(column(rows, "training").to_numpy(zero_copy_only=False))):
            here = slice(end, end := end + len(part.codes))
            own, known = training[part.owner], counts[at][where]
            seen[here], counted[here] = known[0], own
            found[here], kind[here] = m.word_shares(
                where, known, part.place, part.owner, own.astype(np.int64), trained_texts, n, chance[at][where[0]]
            )
        return group, seen, counted, found, kind

    def adjust(run: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, counted, found, kind = predictions(rows, answers)
        result = m.fit(found, kind, m.WORD_SHAPE, counted)
        return pa.table({"sums": pa.array([result.reshape(-1).tolist()], pa.list_(pa.float64()))})

    both = lambda answers, f, schema: grouped.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(f, schema)
    sums = both(answers, adjust, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n"))
    accounted = sums.agg(F.array_sort(F.collect_list(F.struct("pos", "n")))["n"])
    # The sums come as a subquery, so texts and answers are shuffled once for all steps. One row of each group carries them.
    weighed = answers.withColumn("accounted", F.when(F.col("part") == 0, accounted.scalar()))

    def score(run: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        mix = m.weights(np.array(answers["accounted"].drop_null()[0].as_py()).reshape(m.WORD_SHAPE))
        group, counts, _, found, kind = predictions(rows, answers.drop_columns("accounted"))
        owner = np.repeat(np.arange(len(rows)), group.sizes)
        each = lambda values: np.bincount(owner, values, len(rows))
        lengths = np.concatenate([pc.binary_length(part.words).to_numpy()[part.codes] + 1 for part in group.slices])
        result = m.read_texts(found, mix, group.sizes, kind)
        return pa.table({
            "key": rows["key"], "training": rows["training"], "n_tokens": pa.array(group.sizes), "n_known": pa.array(each(counts > 0).astype(np.int64)),
            "base_score": pa.array(each(np.log10(counts + 0.1) - divisor)), "score": pa.array(result), "bits_per_byte": pa.array(-result / np.log10(2) / each(lengths)),
        })

    kind = rows.schema["key"].dataType.simpleString()
    scored = both(weighed, score, f"key {kind}, training boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
    scored = stored(scored, "text-scores")
    return scored.select(F.col("key").alias(key), "training", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def column(rows: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    chunks = rows[name].chunks
    return pa.concat_arrays(chunks) if chunks else pa.array([], rows[name].type)
