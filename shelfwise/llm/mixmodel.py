"""A language model that mixes the predictions of several context lengths.

A text is a stream of words with an end. Each word is predicted from how often it was seen
after the last two, one and no words of the training texts, from how often this text
has used it so far, and from its spelling, which covers words never seen. A word's spelling is in turn a
stream of bytes with an end, predicted from the last five bytes and fewer. The predictions are
averaged with trained weights, which depend on the contexts at hand. While a text is
read, they move towards the predictions that have been right in it.

All counts are exact; sequences are named by hashes of 48 bits.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm.words import scramble

#: Preceding words and bytes that contexts reach back.
WORDS_BACK, BYTES_BACK = 2, 5

#: Classes of a context's count, and of the place in a text.
LEVELS, PLACES = 8, 4

#: Predictions and weight classes of words and of bytes.
WORD_SHAPE = ((WORDS_BACK + 1) * LEVELS * PLACES, WORDS_BACK + 4)
BYTE_SHAPE = ((BYTES_BACK + 1) * LEVELS, BYTES_BACK + 2)

#: Words after which a text's own record counts as much as the trained weights.
STEADY = 4.0

#: Symbols whose predictions are weighed at a time.
BLOCK = 1 << 17


def sequences(symbols: np.ndarray, place: np.ndarray, back: int) -> np.ndarray:
    """Names of the last 1, 2, ... ``back`` + 1 symbols at each position; before its start a stream has a mark."""
    found = [scramble(symbols)]
    for k in range(1, back + 1):
        before = np.empty_like(symbols)
        before[1:] = found[-1][:-1]
        before[place == 0] = k
        found.append(scramble(scramble(before + np.uint64(k)) + symbols))
    return np.stack(found) >> np.uint64(16)


def repeats(numbers: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each entry's number occurs before it among those of the same owner, and how often in all.

    Entries of one owner stand together.
    """
    bits = np.uint64(len(numbers).bit_length())
    ranked = np.sort(numbers.astype(np.uint64) << bits | np.arange(len(numbers), dtype=np.uint64))
    order, ranked = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), ranked >> bits
    owner = owner[order]
    new = np.flatnonzero(np.append(True, (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1]))[: len(numbers)])
    sizes, result = np.diff(np.append(new, len(numbers))), np.empty((2, len(numbers)), np.int64)
    result[0, order] = np.arange(len(numbers)) - np.repeat(new, sizes)
    result[1, order] = np.repeat(sizes, sizes)
    return result[0], result[1]


def shares(counts: np.ndarray, place: np.ndarray, streams: np.ndarray, symbols: np.ndarray, lowest: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each context length's prediction, led by ``lowest``, and the class of the longest context seen.

    ``counts`` has a row per length of ``sequences``; they come from so many ``streams`` and ``symbols``.
    After a context never seen the next shorter one predicts.
    """
    found, kind = [lowest], np.zeros(len(place), np.int64)
    for k, seen in enumerate(counts):
        context = np.where(place > 0, np.concatenate([[0], counts[k - 1][:-1]]), streams) if k else symbols
        level = np.minimum(LEVELS - 1, np.log2(np.maximum(context, 1))).astype(np.int64)
        kind = np.where(context > 0, k * LEVELS + level, kind)
        found.append(np.where(context > 0, seen / np.maximum(context, 1), found[-1]))
    return found, kind


def word_shares(numbers: np.ndarray, counts: np.ndarray, place: np.ndarray, owner: np.ndarray, counted: np.ndarray, texts: int, words: int, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All predictions of each word (a column each) and its weight class.

    ``numbers`` tell the sequences that end at a word apart. ``owner`` is the text a word stands in and ``counted`` whether that
    is one of the so many ``texts`` behind the counts. If it is, its own part is taken off, so that every text is predicted from others.
    """
    (used, *_), (pair, *_), _ = found = [repeats(n, owner) for n in numbers]
    counts = counts - np.stack([own for _, own in found]) * counted
    found, kind = shares(counts, place, texts - counted, words - np.bincount(owner)[owner] * counted, spelling)
    found.append(np.where(place > 0, used / np.maximum(place, 1), found[1]))
    before = np.where(place > 0, np.concatenate([[0], used[:-1]]), 0)
    found.append(np.where(before > 0, pair / np.maximum(before, 1), found[-1]))
    return np.stack(found).T, kind * PLACES + np.minimum(PLACES - 1, np.log2(place + 1) / 3).astype(np.int64)


def fit(found: np.ndarray, kind: np.ndarray, shape: tuple[int, int], counted: np.ndarray | None = None, rounds: int = 6) -> np.ndarray:
    """How many symbols of each weight class each prediction accounts for; only those ``counted``, if given."""
    blocks = []
    for start in range(0, len(kind), BLOCK):
        here = slice(start, start + BLOCK)
        order = np.argsort(kind[here].astype(np.uint16), kind="stable").astype(np.int32)
        if counted is not None:
            order = order[counted[here][order]]
        sizes = np.bincount(kind[here][order], minlength=shape[0])
        blocks.append((found[here].T, order, [(k, end - sizes[k], end) for k, end in enumerate(np.cumsum(sizes)) if sizes[k]]))
    result = np.ones(shape)
    for _ in range(rounds):
        mix, result = weights(result), np.zeros(shape)
        for part, order, classes in blocks:
            # Symbols of one class side by side share their weights.
            part = part.take(order, axis=1)
            for k, start, end in classes:
                some = part[:, start:end]
                result[k] += mix[k] * (some @ (1 / (mix[k] @ some)))
    return result


def weights(accounted: np.ndarray) -> np.ndarray:
    """Weights per class; a class seldom met leans on the average of all."""
    average = accounted.sum(axis=0) + 1
    some = accounted + 5 * average / average.sum() + 0.01
    return some / some.sum(axis=1, keepdims=True)


def read_texts(found: np.ndarray, trained: np.ndarray, sizes: np.ndarray, kind: np.ndarray | None = None) -> np.ndarray:
    """log10 of each text's probability; ``trained`` has the weights at each word, from which those of a text move away.

    With ``kind``, the class of each word, ``trained`` has the weights of each class.
    """
    order = np.argsort(-sizes, kind="stable")
    start, left = (np.cumsum(sizes) - sizes)[order], -sizes[order]
    found, trained = np.ascontiguousarray(found.T), np.ascontiguousarray(trained.T)
    right, expected = np.full((2, len(found), len(sizes)), STEADY)
    result = np.zeros(len(sizes))
    for i in range(int(sizes.max(initial=0))):
        n = np.searchsorted(left, -i)
        at = start[:n] + i
        usual = trained.take(at if kind is None else kind[at], axis=1)
        part = usual * right[:, :n]
        part /= expected[:, :n]
        whole = part.sum(axis=0)
        part *= found.take(at, axis=1)
        chance = part.sum(axis=0)
        result[:n] += np.log10(chance / whole)
        part /= chance
        right[:, :n] += part
        expected[:, :n] += usual
    return result[np.argsort(order)]


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of bytes in ``words``, each with its end, then the place in the word and the word of every position."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    symbols = np.full(int(sizes.sum()), 1, np.uint64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(2)
    place = np.arange(len(symbols)) - np.repeat(ends + 1 - sizes, sizes)
    return sequences(symbols, place, BYTES_BACK), place, np.repeat(np.arange(len(words)), sizes)
