"""A linear-chain conditional random field over words, in numpy.

A word's label depends on features of the word and on the labels beside it.
Forward and backward passes run over many padded sequences at once."""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np

# Slots that features are hashed into.
SLOTS = 1 << 16
# Most scores (sequences times positions times labels) that are fitted at once.
FITTED_SCORES = 4_000_000
# Words whose features are held at once while words are scored.
SCORED_WORDS = 4_000


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Slots of the word's affixes, n-grams (of UTF-8 bytes) and lexicon entry."""
    w = b"^%b$" % word.encode("utf-8", "replace")
    keys = [crc32(w, 1), crc32(w[:3], 2), crc32(w[:4], 2), crc32(w[:5], 2), crc32(w[-3:], 3), crc32(w[-4:], 3),
            crc32(w[-5:], 3), *[crc32(w[i:i + 2]) for i in range(len(w) - 1)],
            *[crc32(w[i:i + 3]) for i in range(len(w) - 2)]]
    if word in lexicon:
        keys.append(crc32(b"lexicon", lexicon[word]))
    return keys


def feature_table(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words one after the other, and how many each word has."""
    found = [word_features(w, lexicon) for w in words]
    n = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, n.sum()) % SLOTS, n


def word_scores(words: list[str], weights: np.ndarray, lexicon: dict[str, int]) -> np.ndarray:
    """Scaled sum of feature weights per label for each word."""
    scores = np.zeros((len(words), weights.shape[1]), weights.dtype)
    for i in range(0, len(words), SCORED_WORDS):
        feature, n = feature_table(words[i:i + SCORED_WORDS], lexicon)
        sums = np.add.reduceat(weights[feature], np.cumsum(n) - n, axis=0)
        scores[i:i + SCORED_WORDS] = sums / np.sqrt(n)[:, None]
    return scores


def marginals(scores: np.ndarray, real: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward over `scores` (sequences, positions, labels); `real`
    marks positions that hold a word, which come first in each row. Returns
    label probabilities, expected transitions and the sum of log partition values."""
    s, t, k = scores.shape
    top = scores.max(2, keepdims=True)
    e, a = np.exp(scores - top), np.exp(trans)
    f, b, scale = np.zeros((s, t, k)), np.ones((s, t, k)), np.ones((s, t))
    for i in range(t):
        now = e[:, i] if i == 0 else (f[:, i - 1] @ a) * e[:, i]
        scale[:, i] = np.where(real[:, i], now.sum(1), 1.0)
        f[:, i] = np.where(real[:, i, None], now / scale[:, i, None], f[:, i - 1] if i else 1.0 / k)
    for i in range(t - 2, -1, -1):
        back = (b[:, i + 1] * e[:, i + 1]) @ a.T / scale[:, i + 1, None]
        b[:, i] = np.where(real[:, i + 1, None], back, 1.0)
    p = f * b * real[:, :, None]
    right = b[:, 1:] * e[:, 1:] * (real[:, 1:] / scale[:, 1:])[:, :, None]
    pairs = a * np.einsum("stk,stl->kl", f[:, :-1], right, optimize=True)
    return p, pairs, float((np.log(scale) * real).sum() + (top[:, :, 0] * real).sum())


def fit(sequences: list[tuple[list[str], list[int]]], n_labels: int, lexicon: dict[str, int],
        steps: int = 40, rate: float = 0.15, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions that make the labels of `sequences` likely."""
    words = {w: i for i, w in enumerate(dict.fromkeys(w for ws, _ in sequences for w in ws))}
    feature, n = feature_table(list(words), lexicon)
    owner, share, starts = np.repeat(np.arange(len(words)), n), 1 / np.sqrt(n), np.cumsum(n) - n
    t = max(len(ws) for ws, _ in sequences)
    ids, gold = np.zeros((len(sequences), t), np.int64), np.zeros((len(sequences), t), np.int64)
    real = np.zeros((len(sequences), t), bool)
    for i, (ws, ls) in enumerate(sequences):
        ids[i, :len(ws)], gold[i, :len(ws)], real[i, :len(ws)] = [words[w] for w in ws], ls, True
    parts = np.array_split(np.arange(len(sequences)), real.size * n_labels // FITTED_SCORES + 1)
    both = real[:, 1:]
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    weights, trans = np.zeros((SLOTS, n_labels)), np.zeros((n_labels, n_labels))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(trans), np.zeros_like(trans)]
    total = real.sum()
    for step in range(1, steps + 1):
        scores = np.stack([np.add.reduceat(weights[feature, k], starts) for k in range(n_labels)], 1) * share[:, None]
        by_word, pairs = np.zeros((len(words), n_labels)), np.zeros((n_labels, n_labels))
        for part in parts:
            held, at = real[part], ids[part][real[part]]
            p, found, _ = marginals(scores[ids[part]], held, trans)
            miss = p[held]
            miss[np.arange(len(miss)), gold[part][held]] -= 1
            pairs += found
            for k in range(n_labels):
                by_word[:, k] += np.bincount(at, miss[:, k], len(words))
        by_word *= share[:, None]
        grad = np.stack([np.bincount(feature, by_word[owner, k], SLOTS) for k in range(n_labels)], 1) / total
        for x, g, m, v in ((weights, grad + decay * weights, *state[:2]), (trans, (pairs - seen) / total, *state[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return weights, trans
