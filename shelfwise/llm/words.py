"""Texts of an Arrow batch as words, shingles and characters, without a Python loop per word.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Words and shingles are named by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Odd multipliers of the polynomial word hash and of the mixing steps.
BASE = 0xD6E8FEB86659FD93
MIX = np.uint64(0x9E3779B97F4A7C15)

#: Texts are worked on in runs of about so many bytes, so temporary arrays stay small.
RUN_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {}

#: Gives freed memory back to the system, where the C library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def numbered(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each distinct one of the ``keys``, all at most ``most``, and where each number first occurs."""
    bits = len(keys).bit_length()
    if most.bit_length() + bits > 64:
        _, first, numbers = np.unique(keys, return_index=True, return_inverse=True)
        return numbers, first
    # Sorting keys that carry their place is several times as fast as sorting places by key.
    ranked = np.sort(keys.astype(np.uint64) << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    order, ranked = (ranked & np.uint64((1 << bits) - 1)).astype(np.int64), ranked >> np.uint64(bits)
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, order[new]


def finder(table: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places of names in the sorted ``table`` of hashes of 48 bits.

    A name that is missing gets the place of the next higher one; for such names the table must end with 2**48.
    """
    bits = max(1, len(table).bit_length())
    shift = np.uint64(48 - bits)
    start = np.zeros((1 << bits) + 2, np.int32 if len(table) < 1 << 31 else np.int64)
    np.cumsum(np.bincount((table >> shift).astype(np.int64), minlength=(1 << bits) + 1), out=start[1:])

    def find(names: np.ndarray) -> np.ndarray:
        at = start[names >> shift]
        late = np.flatnonzero(table[at] < names)
        while len(late):
            at[late] += 1
            late = late[table[at[late]] < names[late]]
        return at

    return find


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, RUN_BYTES)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets (one more than texts) and the bytes of all texts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a longer text stands alone."""
    bounds, _ = raw_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end
    # Workers live on after a task; what Arrow and NumPy no longer need should not stay with them.
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word offsets per text (one more than texts) and the hash of every word."""
    bounds, data = raw_bytes(texts)
    if not len(data):
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64)
    white = WHITE[data]
    first, last = ~white, ~white
    first[1:] &= white[:-1]
    last[:-1] &= white[1:]
    filled = bounds[1:] > bounds[:-1]
    for marks, edges in ((first, bounds[:-1][filled]), (last, bounds[1:][filled] - 1)):
        marks[edges] = ~white[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return np.searchsorted(starts, bounds), scramble((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    for run in runs(texts):
        bounds, words = word_hashes(run)
        rolled = words[: max(0, len(words) - width + 1)]
        for i in range(1, width):
            rolled = scramble(rolled) + words[i : len(words) - width + 1 + i]
        rolled = scramble(rolled)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= width:
                yield np.unique(rolled[start : end - width + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for w in words[start:end]:
                    whole = _fold(whole, w)
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _fold(so_far: np.uint64, word: np.uint64) -> np.uint64:
    return scramble(np.array([so_far], np.uint64) ^ MIX)[0] ^ word


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word offsets per text (one more than texts), the code of every word, and the words by code (binary)."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = words.flatten()
    filled = pc.not_equal(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    bounds = words.offsets.to_numpy()
    return kept[bounds - bounds[0]], coded.indices.to_numpy(), coded.dictionary.cast(pa.binary())


def decoded(texts: pa.Array) -> list[str]:
    """The texts as Python strings: null as empty, bytes that are not UTF-8 replaced."""
    return [(t or b"").decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()]
