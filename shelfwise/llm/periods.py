"""Periodic runs: stretches of a text that repeat the same words over and over.

Every run holds a Lyndon word of the length of its period that no longer Lyndon word
starting there extends, in the alphabet's order or its reverse. So each place of a text gives one
candidate per order, and two suffix trees, of the text and its reversal, tell at once how
far it extends to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.suffixtree import CommonPrefixes, SuffixTree
from shelfwise.llm.words import runs as slices, scramble

#: Shortest run in words, and how often its period must fit into it.
SHORTEST, REPEATS = 24, 3

#: In a run of SHORTEST words or more and REPEATS periods, every sequence of so many words comes twice.
GRAM = 8


def _lyndon_lengths(rank: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word at each place: up to the next place with a smaller suffix."""
    n = len(rank) - 1
    lengths = np.zeros(n, np.int64)
    later: list[int] = [n]
    for i in range(n - 1, -1, -1):
        here = rank[i]
        while rank[later[-1]] > here:
            later.pop()
        lengths[i] = later[-1] - i
        later.append(i)
    return lengths


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """All runs of a sequence of positive numbers as rows ``(start, length, period)``, by start and period.

    A run has at least SHORTEST numbers and REPEATS periods, and cannot be extended.
    """
    n = len(numbers)
    if n < SHORTEST:
        return np.zeros((0, 3), np.int64)
    text = numbers.tolist()
    tree = SuffixTree(text)
    ahead, back = CommonPrefixes(tree), CommonPrefixes(SuffixTree(text[::-1]))
    found = []
    for rank in (ahead.place.tolist(), tree.tour(falling=True)[1]):
        period = _lyndon_lengths(rank)
        at = np.flatnonzero(period * REPEATS <= n)
        at = at[at + period[at] < n]
        period = period[at]
        right = ahead(at, at + period)
        left = np.zeros(len(at), np.int64)
        inner = at > 0
        left[inner] = back(n - at[inner], n - at[inner] - period[inner])
        found.append(np.stack([at - left, period + left + right, period], axis=1))
    every = np.concatenate(found)
    every = every[every[:, 1] >= np.maximum(SHORTEST, REPEATS * every[:, 2])]
    return np.unique(every[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeating_parts(codes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Parts ``(start, end)`` of the texts that together hold all their runs.

    ``codes`` are the words of several texts, divided at ``bounds``. Within a run every
    GRAM words come again no further away than a period, so a place
    whose words come again only at a distance, or never, lies in no run that is shorter than REPEATS such distances. Ordinary text has
    few other places, which saves building trees for it. Nothing depends on this but time.
    """
    n = len(codes) - GRAM + 1
    if n < 1:
        return []
    rolled = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n].astype(np.uint64)
    for i in range(GRAM):
        rolled = scramble(rolled) + codes[i : i + n].astype(np.uint64)
    inside = np.ones(n, bool)
    for k in range(1, GRAM):
        ends = bounds[1:] - k
        inside[ends[(ends >= 0) & (ends < n)]] = False
    order = np.argsort(rolled, kind="stable")
    order = order[inside[order]]
    gap = np.where(rolled[order[1:]] == rolled[order[:-1]], np.diff(order), n + SHORTEST)
    nearest = np.full(n, n + SHORTEST)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    alive = inside & (nearest <= n)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], alive.astype(np.int8), [0]])))
        first, last = edges[::2], edges[1::2]
        size = last - first + GRAM - 1
        still = alive.copy()
        still[alive] = np.repeat(size, last - first) >= np.maximum(SHORTEST, REPEATS * nearest[alive])
        if still.sum() == alive.sum():
            return list(zip(first.tolist(), (last + GRAM - 1).tolist()))
        alive = still


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Bounds per text (one more than texts) and all words in order; null counts as empty."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = words.flatten()
    filled = pc.not_equal(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    bounds = words.offsets.to_numpy()
    return kept[bounds - bounds[0]], flat.filter(filled)


def collapse_runs(docs: DataFrame, text: str = "text", out: str = "periodic") -> DataFrame:
    """Add column ``out`` with each text's runs and the text without their repetitions.

    Words are divided by ASCII white space and equal only if all their characters are. A run is a longest stretch of
    at least 24 words that repeats its smallest period at least three times. ``out`` holds ``runs`` (``start``, ``length``
    and ``period`` in words, by start and period) and ``collapsed``: the words outside of runs and the first period of each run, unless another run
    repeats them, joined by single spaces.

    Whole texts are searched. A null or empty text has no runs and collapses to an empty one. Rows are
    treated one by one, so repeated rows and keys don't matter; other columns stay as they are.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(texts: pa.Array) -> pa.Array:
        bounds, words = split_words(texts)
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        found = [np.zeros((0, 3), np.int64)]
        for start, end in repeating_parts(codes, bounds):
            part = find_runs(np.unique(codes[start:end], return_inverse=True)[1] + 1)
            found.append(part + [start, 0, 0])
        every = np.concatenate(found)
        every = every[np.lexsort((every[:, 2], every[:, 0]))]
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, every[:, 0] + every[:, 2], 1)
        np.add.at(change, every[:, 0] + every[:, 1], -1)
        kept = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[bounds]
        lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
        owner = np.searchsorted(bounds, every[:, 0], side="right") - 1
        columns = [every[:, 0] - bounds[owner], every[:, 1], every[:, 2]]
        values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))
        each = np.searchsorted(owner, np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(each, pa.int32()), values), pc.binary_join(lists, " ")], names=["runs", "collapsed"]
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for piece in slices(batch[text]):
                part = batch.slice(start, len(piece))
                start += len(piece)
                yield pa.record_batch([*part.columns, search(piece)], names=[*batch.schema.names, out])

    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return docs.mapInArrow(apply, docs.withColumn(out, F.lit(None).cast(kind)).schema)
