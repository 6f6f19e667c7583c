"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups, and each group is packed on its own
by first-fit decreasing: the pieces go, longest first, to the first sequence with
enough room. A tournament tree over the sequences' free room finds it in
logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import runs

#: Text bytes per group: enough documents to fill sequences well, few enough for one task's memory.
GROUP_BYTES = 6_000_000

#: Pieces of documents returned at a time.
PIECES = 1024


class Rooms:
    """Tournament tree whose leaves are the sequences' free room; each node holds the larger of its two."""

    def __init__(self, n: int, length: int) -> None:
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` tokens into the first sequence with room for them; returns its number."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            at += most[at] < size
        found = at - self.leaves
        most[at] -= size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Sequence number of each piece; no piece may be longer than ``length``."""
    places = np.empty(len(sizes), np.int64)
    full = sizes == length
    places[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    rest = rest[np.argsort(-sizes[rest], kind="stable")]
    rooms = Rooms(len(rest), length)
    places[rest] = [full.sum() + rooms.take(size) for size in sizes[rest].tolist()]
    return places


def pack(lengths: np.ndarray, length: int, least_cut: int = 16) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, size, sequence, offset)`` for documents of ``lengths`` tokens.

    Documents longer than a sequence are cut into whole sequences and a rest.
    After first-fit decreasing, the emptiest sequences are taken apart again to
    fill gaps of at least ``least_cut`` tokens in the others.
    """
    count = -(-lengths // length)
    owner = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * length
    size = np.minimum(length, lengths[owner] - start)
    content: list[list[tuple[int, int, int]]] = [[] for _ in range(len(owner))]
    for piece, place in zip(zip(owner.tolist(), start.tolist(), size.tolist()), first_fit_decreasing(size, length).tolist()):
        content[place].append(piece)
    content = [c for c in content if c]
    room = [length - sum(p[2] for p in c) for c in content]
    loose = sorted((i for i, r in enumerate(room) if r >= least_cut), key=lambda i: room[i])
    first, last = 0, len(loose) - 1
    while first < last:
        to, source = loose[first], loose[last]
        if room[to] < least_cut:
            first += 1
            continue
        if not content[source]:
            last -= 1
            continue
        doc, begin, n = content[source].pop()
        moved = min(n, room[to])
        content[to].append((doc, begin + n - moved, moved))
        if moved < n:
            content[source].append((doc, begin, n - moved))
        room[to] -= moved
        room[source] += moved
    pieces = []
    for sequence, parts in enumerate(c for c in content if c):
        offset = 0
        for doc, begin, n in parts:
            pieces.append((doc, begin, n, sequence, offset))
            offset += n
    return pieces


def pick(ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the numbered ``words``, one after the other, and how many each has; ``counts`` divides ``ids`` into words."""
    sizes = counts[words]
    first = (np.cumsum(counts) - counts)[words]
    ends = np.cumsum(sizes)
    return ids[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


class Encoder:
    """Turns texts into token ids, with every distinct word encoded about once per process.

    The tokenizer drops white space, never joins characters across it and ignores case, so texts can be put
    together from words. It also splits letters from most marks that follow; parting them first leaves
    fewer distinct words. About KEPT words are remembered.
    """

    KEPT = 200_000

    #: Words encoded as one text, which saves handling each result on its own.
    JOINED = 1000

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        #: Whether an id is the last of a run of letters.
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.last[i] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _one_by_one(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has."""
        letters = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        plain = words.filter(pa.array(letters)).to_pylist()
        groups = [plain[i : i + self.JOINED] for i in range(0, len(plain), self.JOINED)]
        parts, counts = [], []
        for group, ids in zip(groups, self._one_by_one([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(group):
                parts.append(np.array(ids, np.uint32))
                counts.append(np.diff(ends, prepend=0))
            else:  # a few letters turn into a letter and a mark in lower case
                each = self._one_by_one(group)
                parts.append(np.array([i for ids in each for i in ids], np.uint32))
                counts.append(np.array([len(ids) for ids in each], np.int64))
        each = self._one_by_one(words.filter(pa.array(~letters)).to_pylist())
        parts.append(np.array([i for ids in each for i in ids], np.uint32))
        counts.append(np.array([len(ids) for ids in each], np.int64))
        place = np.empty(len(words), np.int64)
        place[np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])] = np.arange(len(words))
        return pick(np.concatenate(parts), np.concatenate(counts), place)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct words, and how many each has."""
        if len(self.known) > self.KEPT:
            self._forget()
        at = pc.index_in(words, value_set=self.known)
        new = at.is_null().to_numpy(zero_copy_only=False)
        places = at.fill_null(0).to_numpy().astype(np.int64)
        if new.any():
            fresh = words.filter(pa.array(new))
            ids, counts = self._encode(fresh)
            places[new] = len(self.known) + np.arange(len(fresh))
            self.known = pa.concat_arrays([self.known, fresh])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return pick(self.ids, self.counts, places)

    def texts(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text followed by ``end_id``."""
        for run in runs(texts):
            parted = pc.replace_substring_regex(run.fill_null(""), r"""(\p{L})([.,;:!?)"*#%&$])""", r"\1 \2")
            words = pc.ascii_split_whitespace(parted)
            flat = words.flatten()
            # A special token keeps its case: in capitals it is ordinary text.
            coded = pc.if_else(pc.match_substring(flat, "<|"), flat, pc.ascii_lower(flat)).dictionary_encode()
            ids, sizes = pick(*self.words(coded.dictionary), coded.indices.to_numpy())
            bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            for a, b in zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist()):
                yield np.append(ids[a:b], np.uint32(end_id))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of this process; Spark keeps Python workers from task to task."""
    return Encoder(definition)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    key: str = "doc_id",
    length: int = 2048,
    end_id: int = 1,
    seed: int = 11,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose model drops white space;
    it is read on the driver and sent to the tasks. Returns one row per piece:
    ``key``, ``start`` (ids of its document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is its end id alone. Every row is packed, also rows
    that repeat a key.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    rows = rows.withColumn("packing_group", F.pmod(F.xxhash64("key", "text", F.lit(seed)), F.lit(groups)))
    kind = rows.schema["key"].dataType.simpleString()

    def packed(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        # The order within the group must not depend on how rows arrived.
        table = table.take(pc.sort_indices(table, sort_keys=[("key", "ascending"), ("text", "ascending")]))
        keys = table["key"].combine_chunks()
        ids = [x for chunk in table["text"].chunks for x in encoder(definition.value).texts(chunk, end_id)]
        del table
        pieces = np.array(pack(np.fromiter(map(len, ids), np.int64, len(ids)), length), np.int64).reshape(-1, 5)
        for start in range(0, len(pieces), PIECES):
            part = pieces[start : start + PIECES]
            data = [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in part.tolist()]
            yield pa.RecordBatch.from_pydict({
                key: keys.take(pa.array(part[:, 0])),
                "start": part[:, 1],
                "length": part[:, 2],
                "ids": pa.array(data, pa.binary()),
                "ids_crc32": pa.array([zlib.crc32(d) for d in data], pa.int64()),
                "doc_tokens": pa.array([len(ids[d]) for d in part[:, 0].tolist()], pa.int64()),
                "sequence_id": part[:, 3] + (group[0].as_py() << 32),
                "offset": part[:, 4],
            })

    return rows.groupBy("packing_group").applyInArrow(
        packed,
        f"`{key}` {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
