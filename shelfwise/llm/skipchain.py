"""A skip-chain conditional random field over the tokens of documents.

Each token has a score per label from its features. Neighbouring tokens, and distant ones that
are alike, are tied by scores for pairs of labels, so that what is sure in one place of
a document counts in all others. The labels' probabilities come from messages that tokens exchange
along these ties until they settle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Kinds of ties: to the next token, and to a token that is alike.
NEXT, ALIKE = 0, 1

#: Probability of each label but the first for a token about which nothing is known.
RARE = 1e-3

#: Odds that tokens which are alike have the same label, before any is seen.
SAME = 1e6

#: Rounds of messages at most; they settle long before, as each tie weakens what it passes on.
ROUNDS = 200


@dataclass
class Tokens:
    """Tokens of one or many documents, with no ties between documents.

    ``features`` has a row of feature numbers per token, ``labels`` the known label of each token or -1,
    and ``ties`` rows ``(from, to, kind)``.
    """

    features: np.ndarray
    labels: np.ndarray
    ties: np.ndarray

    def both_ways(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Source, target, kind and direction (1: backwards) of each tie, first all forwards, then all backwards."""
        one, two, kind = self.ties.T
        back = np.repeat([0, 1], len(one))
        return np.concatenate([one, two]), np.concatenate([two, one]), np.tile(kind, 2), back


def joined(parts: list[Tokens]) -> Tokens:
    """Several token sets as one."""
    first = np.cumsum([0, *(len(p.labels) for p in parts)])
    ties = [p.ties + [n, n, 0] for p, n in zip(parts, first)]
    return Tokens(np.concatenate([p.features for p in parts]), np.concatenate([p.labels for p in parts]), np.concatenate(ties))


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Field:
    """The learned scores: per feature and label, and per kind of tie and pair of labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def _alone(self, tokens: Tokens) -> np.ndarray:
        prior = np.log(np.full(self.pairs.shape[1], RARE))
        prior[0] = 0
        return prior + self.weights[tokens.features].sum(axis=1)

    def _tied(self, kind: np.ndarray, back: np.ndarray) -> np.ndarray:
        return np.stack([self.pairs, self.pairs.transpose(0, 2, 1)])[back, kind]

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Probability of every label for each token; known labels are certain."""
        alone = self._alone(tokens)
        known = np.flatnonzero(tokens.labels >= 0)
        alone[known] = -50
        alone[known, tokens.labels[known]] = 50
        source, target, kind, back = tokens.both_ways()
        pairs = self._tied(kind, back)
        answer = np.roll(np.arange(len(source)), len(source) // 2)
        messages = np.zeros((len(source), alone.shape[1]))
        belief = alone
        for _ in range(ROUNDS if len(source) else 0):
            new = _log_sum((belief[source] - messages[answer])[:, :, None] + pairs, axis=1)
            new = (new - new.max(axis=1, keepdims=True) + messages) / 2  # halfway, so that loops don't swing
            moved = np.abs(new - messages).max()
            messages = new
            belief = alone.copy()
            np.add.at(belief, target, messages)
            if moved < 1e-4:
                break
        return np.exp(belief - _log_sum(belief, axis=1)[:, None])


def learn(tokens: Tokens, n_features: int, n_labels: int, steps: int = 300, rate: float = 0.1, decay: float = 1.0) -> Field:
    """Fit a field to the tokens whose labels are known.

    Each such token's label is predicted from its features and the labels tied to it (pseudo-likelihood),
    which needs no messages. ``decay`` draws scores towards what holds before any token is seen: 0, but
    ``log(SAME)`` for equal labels of tokens that are alike.
    """
    usual = np.stack([np.zeros((n_labels, n_labels)), np.log(SAME) * np.eye(n_labels)])
    field = Field(np.zeros((n_features, n_labels)), usual.copy())
    n = len(tokens.labels)
    if not n:
        return field
    source, target, kind, back = tokens.both_ways()
    known = tokens.labels >= 0
    actual = np.eye(n_labels)[tokens.labels]
    given = tokens.labels[source]
    sure = given >= 0
    target, kind, back, given = target[sure], kind[sure], back[sure], given[sure]
    sizes = [np.full_like(a, 1e-8) for a in (field.weights, field.pairs)]
    for _ in range(steps):
        scores = field._alone(tokens)
        np.add.at(scores, target, field._tied(kind, back)[np.arange(len(given)), given])
        missing = actual - np.exp(scores - _log_sum(scores, axis=1)[:, None])
        missing[~known] = 0
        weights = np.zeros_like(field.weights)
        for column in tokens.features.T:
            np.add.at(weights, column, missing)
        pairs = np.zeros_like(field.pairs)
        ahead = back == 0
        np.add.at(pairs, (kind[ahead], given[ahead]), missing[target[ahead]])
        turned = np.zeros_like(field.pairs)
        np.add.at(turned, (kind[~ahead], given[~ahead]), missing[target[~ahead]])
        pairs += turned.transpose(0, 2, 1)
        pairs += decay * usual
        for values, slope, size in ((field.weights, weights, sizes[0]), (field.pairs, pairs, sizes[1])):
            slope -= decay * values
            size += slope**2
            values += rate * slope / np.sqrt(size)
    return field
