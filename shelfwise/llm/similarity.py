"""Documents whose word shingles overlap, found without comparing all pairs.

Two sets with a high Jaccard similarity differ in few shingles, so among the
first few shingles of one, in an order shared by all, some must be in the other.
Rare shingles come first and are indexed alone. Frequent ones (common
passages, large groups of near copies) come last: the prefix is extended, and
they are indexed in pairs, which far fewer documents share. Candidates are then
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.components import components
from shelfwise.llm.counters import SCHEMA, chunks, total
from shelfwise.llm.storage import stored
from shelfwise.llm.words import scramble, shingle_sets

#: Counters that tell frequent shingles from rare ones. Shingles that share a counter share its class, which
#: costs time when it is wrong but never a link. More counters suit larger corpora; the driver sends one bit each.
COUNTERS = 1 << 23

#: A signature that more documents share is followed from its first document only, to gather them as one cluster.
LONG_LIST = 200

#: Documents of a cluster that one task compares with each other.
BLOCK = 800

#: From this power of two on, a set has enough classes of frequent shingles to be found by pairs.
LEAST_PAIRED = 5

#: Least number of cells, a power of two, of the coarse count by which most candidates can be ruled out.
CELLS = 64


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def allowed_misses(size: int, percent: int) -> int:
    """Most shingles of a set of ``size`` that a set at least ``percent`` similar can lack."""
    return size + (-percent * size) // 100


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets at least ``percent`` similar share one or more.

    A prefix must hold one more shingle than may be missing. Frequent shingles
    are spread over classes of about three; a class with m of them in the prefix
    shares a pair unless m - 1 are missing, so it counts as m - 1. The number of classes
    depends on the set's size by powers of two, and a set near a power takes part on
    both sides of it, so similar sets always meet. Sets below 2**LEAST_PAIRED shingles may not
    hold enough pairs; their frequent shingles are indexed alone.
    """
    need = allowed_misses(len(shingles), percent) + 1
    common = frequent[_counter(shingles)]
    alone = shingles[~common][:need]
    need -= len(alone)
    if need <= 0:
        return alone
    found, size = [alone], len(shingles)
    for band in {int(np.log2(s)) for s in (size, max(1, size * percent // 100), -(-size * 100 // percent))}:
        if band < LEAST_PAIRED or percent < 75:
            found.append(shingles[common][:need])
            continue
        classes = np.uint64(max(1, (1 << band) // 3))
        rest = shingles[common]
        order = np.lexsort((rest, rest % classes))
        rest = rest[order]
        kind = rest % classes
        again = np.concatenate([[False], kind[1:] == kind[:-1]])
        end = int(np.searchsorted(np.cumsum(again), need)) + 1
        rest, kind = rest[:end], kind[:end]
        for lag in range(1, len(rest)):
            same = kind[lag:] == kind[:-lag]
            if not same.any():
                break
            found.append(scramble(scramble(rest[:-lag][same] + np.uint64(band)) + rest[lag:][same]))
    return np.concatenate(found)


def _content(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return int(scramble(np.array([scramble(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def _coarse(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each cell; 255 stands for 255 or more.

    Large sets have more cells, with four to eight shingles each: in fuller cells unrelated sets look alike.
    """
    cells = max(CELLS, 1 << len(shingles).bit_length() >> 3)
    return np.minimum(255, np.bincount((shingles >> np.uint64(32)).astype(np.int64) % cells, minlength=cells)).astype(np.uint8).tobytes()


def most_common(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For each pair of coarse counts the most shingles that the two sets can share."""
    most, widths = np.zeros(len(a), np.int64), np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2)
    for pair in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == pair).all(axis=1))
        # Cells are numbered modulo their count, so those of the larger set add up to the smaller one's.
        x, y = (np.frombuffer(b"".join(side[r] for r in rows), np.uint8).reshape(len(rows), -1, pair.min()) for side in (a, b))
        shared = np.minimum(x.sum(axis=1, dtype=np.int64), y.sum(axis=1, dtype=np.int64)).sum(axis=1)
        full = (x == 255).any(axis=(1, 2)) | (y == 255).any(axis=(1, 2))
        most[rows] = np.where(full, np.iinfo(np.int64).max, shared)
    return most


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``sets`` at least ``percent`` similar."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(token)[token] > 1
    _, token, owner = *np.unique(token[shared], return_inverse=True), owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        both += has @ has.T
    common = both.astype(np.int64)
    close = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return np.nonzero(np.triu(close, 1))


def spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the lowest one reachable over the pairs ``(a, b)``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Returns a row ``(key, n_shingles, component_id)`` for every input row, where
    ``component_id`` is the smallest key reachable over links, itself included.
    Keys are integers. A text with fewer than ``width`` words has its whole word sequence as one
    shingle; a null or empty text has none and is linked with nothing. Rows that
    repeat a key stay rows of their own. Equal sets are one node from the start,
    whatever their number. The similarity is exact up to collisions of 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = np.zeros(COUNTERS, np.uint8), ["id", "n", "content", "coarse", "part", "chunk", "data"]
        for batch in batches:
            rows, coarse = [], []
            for shingles in shingle_sets(batch["text"], width):
                rows.append((len(shingles), _content(shingles)))
                coarse.append(_coarse(shingles))
                at = _counter(shingles)
                counts[at] += counts[at] < 255
            n, content = np.array(rows, np.int64).reshape(-1, 2).T
            nothing = (pa.nulls(len(n), kind) for kind in (pa.int64(), pa.int32(), pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n), pa.array(content), pa.array(coarse, pa.binary()), *nothing],
                names,
            )
        for rows in chunks(counts):
            nothing = pa.nulls(1, pa.int64())
            yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.nulls(1, pa.binary()), *rows.columns], names)

    described = stored(texts.mapInArrow(describe, f"id long, n long, content long, coarse binary, {SCHEMA}"), "shingle-counts")
    every = described.where("chunk is null").select("id", "n", "content")
    counts = total(described.where("chunk is not null").select("part", "chunk", "data"), COUNTERS, np.uint8, np.uint32)
    frequent = spark.sparkContext.broadcast(counts >= 24 + counts.mean() + 6 * counts.mean() ** 0.5)
    nodes = every.where("n > 0").groupBy("content").agg(F.min("id").alias("node"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for some in (batch["text"].slice(i, 1000) for batch in batches for i in range(0, len(batch), 1000)):
            found, names, sizes = [], [], []
            for shingles in shingle_sets(some, width):
                if len(shingles) and (name := _content(shingles)) not in seen:
                    seen.add(name)
                    found.append(signatures(shingles, frequent.value, percent))
                    names.append(name)
                    sizes.append(len(shingles))
            if found:
                n = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(names, np.int64), n)), pa.array(np.repeat(np.array(sizes, np.int32), n))],
                    ["signature", "content", "n"],
                )

    same = Window.partitionBy("signature")
    postings = texts.select("text").mapInArrow(sign, "signature long, content long, n int")
    postings = postings.repartition("signature").dropDuplicates(["signature", "content"])
    postings = postings.withColumn("sharers", F.count("*").over(same)).where("sharers > 1")
    postings = stored(postings.join(nodes, "content").drop("content"), "shared-signatures")
    # Near copies share many signatures; of those with the same documents one is enough.
    lists = postings.groupBy("signature").agg(F.first("sharers").alias("sharers"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("who"))
    lists = stored(lists.groupBy("sharers", "first", "who").agg(F.min("signature").alias("signature")).drop("who"), "signature-lists")
    postings = postings.drop("sharers").join(lists, "signature")

    short = postings.where(F.col("sharers") <= LONG_LIST).select("signature", "node", "n")
    other = short.select("signature", F.col("node").alias("other"), F.col("n").alias("m"))
    pairs = short.join(other, "signature").where(f"node < other and 100 * least(n, m) >= {percent} * greatest(n, m)").select("node", "other").distinct()
    pairs = stored(pairs, "candidate-pairs")
    stars = postings.where((F.col("sharers") > LONG_LIST) & (F.col("node") != F.col("first"))).select("node", F.col("first").alias("other")).distinct()
    stars = stored(stars, "candidate-stars")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch["n"].to_numpy(), batch["m"].to_numpy()
            most = np.minimum(np.minimum(n, m), most_common(batch["coarse"].to_pylist(), batch["coarse2"].to_pylist()))
            keep = pa.array(100 * most >= percent * (n + m - most))
            yield batch.select(["node", "other"]).filter(keep)

    side = described.where("n > 0").select(F.col("id").alias("node"), "n", "coarse")
    both = pairs.join(side, "node").join(side.select(F.col("node").alias("other"), F.col("n").alias("m"), F.col("coarse").alias("coarse2")), "other")
    close = both.select("node", "other", "n", "m", "coarse", "coarse2").mapInArrow(possible, "node long, other long")
    clusters = stored(components(close.union(stars).toDF("a", "b")), "clusters")
    bits = spark.sparkContext.broadcast(_members(clusters.select("node")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bits.value[batch["id"].to_numpy() % len(bits.value)]))
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [s.tobytes() for s in shingle_sets(part["text"], width)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["node", "shingles"])

    # Only what has a likely partner is read again and sent whole.
    sets = texts.where("id is not null").mapInArrow(gather, "node long, shingles binary")
    links = _compare(sets.join(clusters, "node"), clusters, percent)
    groups = components(links)

    result = every.join(nodes, "content", "left").join(groups, "node", "left")
    own = F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def _members(ids: DataFrame, size: int = 1 << 24) -> np.ndarray:
    """Bits of all ``ids`` modulo ``size``. It lets some other ids pass, which no later join picks up."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(size, bool)
        for batch in batches:
            marks[batch[0].to_numpy() % size] = True
        yield from chunks(marks)

    return total(ids.mapInArrow(mark, SCHEMA), size, bool, bool)


def _compare(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is similar inside each cluster.

    Small clusters share tasks. A cluster of more than BLOCK sets is dealt into
    blocks, and every two blocks meet in a task of their own.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    tasks = max(1, clusters.count() // BLOCK)
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    small = F.struct(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task"), F.lit(-1).alias("x"), F.lit(-1).alias("y"))
    meet = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.col("component").alias("task"), F.least(own, i).alias("x"), F.greatest(own, i).alias("y")))
    dealt = sets.join(sizes, "component").withColumn("at", F.explode(F.when(blocks > 1, meet).otherwise(F.array(small)))).select("at.*", "component", "node", "shingles")

    def compare(_: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component", "ascending"), ("node", "ascending")])
        cluster, node = rows["component"].to_numpy(), rows["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        edges = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        a, b = [], []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            label = spanning(end - start, *linked_pairs(sets[start:end], percent))
            moved = np.flatnonzero(label != np.arange(end - start))
            a.append(node[start + moved])
            b.append(node[start + label[moved]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.groupBy("task", "x", "y").applyInArrow(compare, "a long, b long")
