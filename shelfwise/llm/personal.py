"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written out in full. A skip-chain conditional random field, taught by these
finds, labels the other tokens that hold a digit or an @: those that look like known
ones, stand beside them, or repeat them elsewhere in the document in another form.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.skipchain import ALIKE, NEXT, Field, Tokens, joined, learn
from shelfwise.llm.words import decoded, runs as slices

KINDS = ("email", "ip", "card", "phone")

#: Feature numbers are hashes below this.
FEATURES = 1 << 14

#: A token that no pattern matches needs at least this probability.
SURE = 0.9

#: Numbers that end in so many equal digits are taken for alike.
TELLING_DIGITS = 7

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number starts where no digit comes before, which saves trying each digit of a long one.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each @ with a domain is looked at once, so long texts stay cheap."""
    end = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    turned = digits[::-1]
    return (sum(map(int, turned[::2])) + sum(sum(divmod(2 * int(d), 10)) for d in turned[1::2])) % 10 == 0


def written_out(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data that a pattern matches, sorted; overlaps only between kinds."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37 and 12 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(token: str) -> str:
    """The token with digits as 9, letters as a, and every run of letters as one."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", token))


def _features(token: str, before: str, after: str) -> list[int]:
    shape = _shape(token)
    digits = NOT_DIGITS.sub("", token)
    card = 12 <= len(digits) <= 19 and luhn(digits)
    facts = (f"shape {shape}", f"outline {re.sub('9+', '9', shape)}", f"digits {len(digits)} {card}", f"before {before.lower()}", f"after {after.lower()}")
    return [zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in facts]


#: Most digits that neighbouring tokens of one number hold together; addresses are one token each.
TOGETHER = (0, 0, 19, 15)

#: What is left of a word without the punctuation around it.
CORE = re.compile(r"[+(]?[^\W_](?:.*[^\W_]\)?)?")


def _known_kinds(places: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """For each token 1 + the first kind of personal data it shares characters with, or 0."""
    labels = np.zeros(len(places), np.int64)
    for kind in reversed(range(len(KINDS))):
        own = np.array([(start, end) for start, k, end in spans if k == kind], np.int64).reshape(-1, 2)
        if len(own) and len(places):
            at = np.searchsorted(own[:, 1], places[:, 0], side="right")
            labels[(at < len(own)) & (own[np.minimum(at, len(own) - 1), 0] < places[:, 1])] = kind + 1
    return labels


def tokenise(text: str) -> tuple[np.ndarray, list[tuple[int, int, int]], Tokens]:
    """Places of the tokens that hold a digit or an @, all personal data written out, and the tokens for the field.

    Neighbouring tokens are tied, and each token to the last and the first one that ends in the same digits, or has the
    same text if it holds an @.
    """
    spans = written_out(text)
    words = list(WORD.finditer(text))
    places, features, ties = [], [], []
    alike: dict[str, tuple[int, int]] = {}
    last = -1
    for i, m in enumerate(words):
        if not re.search("[0-9@]", m[0]):
            continue
        here, core = len(places), CORE.search(m[0])
        start, end = core.span() if core else (0, len(m[0]))
        token = m[0][start:end]
        places.append((m.start() + start, m.start() + end))
        before, after = words[i - 1][0] if i else "", words[i + 1][0] if i + 1 < len(words) else ""
        features.append(_features(token[:80], before[:20], after[:20]))
        if here and last == i - 1:
            ties.append((here - 1, here, NEXT))
        last = i
        digits = NOT_DIGITS.sub("", token)
        if "@" in token or len(digits) >= TELLING_DIGITS:
            key = token.lower() if "@" in token else digits[-TELLING_DIGITS:]
            seen = alike.get(key, ())
            ties += [(other, here, ALIKE) for other in sorted(set(seen))]
            alike[key] = (seen[0] if seen else here, here)
    where = np.array(places, np.int64).reshape(-1, 2)
    width = len(_features("", "", ""))
    tokens = Tokens(np.array(features, np.int64).reshape(-1, width), _known_kinds(where, spans), np.array(ties, np.int64).reshape(-1, 3))
    return where, spans, tokens


def _with_numbers(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Which texts hold a digit or an @, and those texts."""
    at = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
    return at, decoded(texts.take(pa.array(at)))


def learn_field(docs: DataFrame, text: str = "text", sample: int = 50_000) -> Field:
    """Teach a field what personal data looks like, from what is written out in about ``sample`` documents.

    The sample is drawn by a hash of the text, so the same documents give the same field.
    """
    n = docs.count()
    h = F.xxhash64(text).alias("h")
    share = min(1.0, sample / max(n, 1))
    chosen = docs.select(F.col(text).alias("text"), h).where(F.pmod("h", F.lit(1 << 20)) <= int(share * (1 << 20)))

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = _with_numbers(batch["text"])
            found = [tokenise(t)[2] for t in texts]
            lists = [[getattr(t, name).ravel().tolist() for t in found] for name in ("features", "labels", "ties")]
            yield pa.record_batch([batch["h"].take(pa.array(at)), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], names=["h", "features", "labels", "ties"])

    rows = chosen.mapInArrow(tokens_of, "h long, features array<long>, labels array<long>, ties array<long>").orderBy("h").limit(sample).collect()
    width = len(_features("", "", ""))
    parts = [Tokens(np.array(r["features"], np.int64).reshape(-1, width), np.array(r["labels"], np.int64), np.array(r["ties"], np.int64).reshape(-1, 3)) for r in rows]
    none = Tokens(np.zeros((0, width), np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64))
    tokens = joined([none, *parts])
    # A token like one that is written out may well be the same entity in a form no pattern knows.
    one, two, tie = tokens.ties.T
    written = tokens.labels > 0
    for a, b in ((one, two), (two, one)):
        tokens.labels[b[(tie == ALIKE) & written[a] & ~written[b]]] = -1
    return learn(tokens, FEATURES, len(KINDS) + 1)


def _added(text: str, places: np.ndarray, kinds: list[int], tokens: Tokens) -> Iterator[tuple[int, int, int]]:
    """Spans of the tokens that the field labels, with the parts of one number put together."""
    beside = {b for _, b, tie in tokens.ties.tolist() if tie == NEXT}
    digits = lambda start, end: len(NOT_DIGITS.sub("", text[start:end]))
    spans: list[tuple[int, int, int]] = []
    last = -1
    for i, kind in enumerate(kinds):
        if kind >= 0:
            start, end = places[i].tolist()
            if kind == last and i in beside and digits(spans[-1][0], end) <= TOGETHER[kind]:
                start = spans.pop()[0]
            spans.append((start, kind, end))
        last = kind
    # The odd part of a number tells nothing about anyone.
    return (s for s in spans if not TOGETHER[s[1]] or digits(s[0], s[2]) >= TELLING_DIGITS)


def _label(field: Field, texts: list[str]) -> list[list[dict]]:
    """The personal data of each text, by start and kind."""
    read = [tokenise(t) for t in texts]
    tokens = joined([r[2] for r in read])
    tokens.labels = np.where(tokens.labels > 0, tokens.labels, -1)
    chances = field.probabilities(tokens)[:, 1:]
    chances[tokens.labels > 0] = 0  # already written out
    kinds = np.where(chances.max(axis=1) >= SURE, chances.argmax(axis=1), -1)
    found, first = [], 0
    for text, (places, spans, own) in zip(texts, read):
        added = _added(text, places, kinds[first : first + len(places)].tolist(), own)
        first += len(places)
        every = sorted([*((*s, True) for s in spans), *((*s, False) for s in added)])
        found.append([{"kind": KINDS[kind], "start": start, "end": end, "written_out": sure} for start, kind, end, sure in every])
    return found


def find_personal_data(docs: DataFrame, field: Field, text: str = "text", out: str = "personal") -> DataFrame:
    """Add column ``out`` with the personal data in each text: ``kind``, ``start``, ``end`` and ``written_out``.

    Places count characters, the end excluded, and are sorted by start, then by the order of KINDS. All that a pattern
    matches is kept and marked ``written_out``; matches of one kind never overlap. The field adds other tokens of which it is
    sure. Whole texts are searched; a null or empty text has no personal data. Rows are treated one by one, so
    repeated rows don't matter, and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("written_out", pa.bool_())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for piece in slices(batch[text]):
                part = batch.slice(start, len(piece))
                start += len(piece)
                at, texts = _with_numbers(piece)
                found: list[list[dict]] = [[]] * len(piece)
                for i, spans in zip(at.tolist(), _label(shared.value, texts) if texts else ()):
                    found[i] = spans
                yield pa.record_batch([*part.columns, pa.array(found, kind)], names=[*batch.schema.names, out])

    spans = "array<struct<kind: string, start: bigint, end: bigint, written_out: boolean>>"
    return docs.mapInArrow(apply, docs.withColumn(out, F.lit(None).cast(spans)).schema)
