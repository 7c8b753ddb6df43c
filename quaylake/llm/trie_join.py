"""Self-join of 64-bit fingerprints on Hamming distance by a binary trie.

The sorted fingerprints are a trie: a node is a range of the array whose
members share their first bits. Pairs of nodes go down the trie together, one
bit at a time, and carry the number of bits in which they differ so far; a
pair over its budget is dropped with all that lies below it."""

from __future__ import annotations

import numpy as np

# Node pairs handled in one step, and fingerprints up to which a node is a leaf.
STEP_PAIRS, LEAF = 1 << 17, 6


def linked(prints: np.ndarray, max_bits: int, equal_bits: int = 0) -> np.ndarray:
    """For every one of the distinct, ascending `prints`, the position of the
    first member of its group: prints are linked when they share their first
    `equal_bits` bits and differ in at most `max_bits` of the others, and a
    group is what links connect. Links inside one group are not listed, and
    node pairs that lie within one group are not searched further."""
    n = len(prints)
    label = np.arange(n)
    if n < 2:
        return label
    ones: dict[int, np.ndarray] = {}
    top = prints >> np.uint64(64 - equal_bits) if equal_bits else np.zeros(n, np.uint64)
    lo = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    hi = np.r_[lo[1:], n]
    stack = [(equal_bits, np.stack([lo, hi, lo, hi, np.zeros(len(lo), np.int64)]))]
    edge = _label_edges(label)
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > STEP_PAIRS:
            stack.append((depth, pairs[:, STEP_PAIRS:]))
            pairs = pairs[:, :STEP_PAIRS]
        a, b, c, d, errors = pairs
        settled = (edge[b - 1] == edge[a]) & (edge[d - 1] == edge[c]) & (label[a] == label[c])
        pairs = pairs[:, ~settled]
        a, b, c, d, errors = pairs
        leaf = (b - a <= LEAF) & (d - c <= LEAF)
        if leaf.any():
            i, j = _members(*pairs[:4, leaf])
            near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
            if _merge(label, i[near], j[near]):
                edge = _label_edges(label)
        pairs = pairs[:, ~leaf]
        if pairs.shape[1]:
            if depth not in ones:
                bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
                ones[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
            stack.append((depth + 1, _children(pairs, ones[depth], max_bits)))
    return label


def _children(pairs: np.ndarray, ones: np.ndarray, max_bits: int) -> np.ndarray:
    """The pairs of children that are not empty and within the budget."""
    a, b, c, d, errors = pairs
    m, k = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
    mirrored = a != c  # a node with itself has one mixed pair, not two
    kids = np.concatenate([np.stack([a, m, c, k, errors]), np.stack([m, b, k, d, errors]),
                           np.stack([a, m, k, d, errors + 1]),
                           np.stack([m, b, c, k, errors + 1])[:, mirrored]], axis=1)
    return kids[:, (kids[0] < kids[1]) & (kids[2] < kids[3]) & (kids[4] <= max_bits)]


def _members(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all members of the leaf pairs."""
    wide, n = d - c, (b - a) * (d - c)
    row = np.repeat(np.arange(len(a)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    i, j = a[row] + at // wide[row], c[row] + at % wide[row]
    return i[i < j], j[i < j]


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> bool:
    """Give linked members the smaller label until all agree; true if any changed."""
    changed = False
    while len(i):
        x, y = label[i], label[j]
        open_ = x != y
        if not open_.any():
            break
        changed = True
        i, j = i[open_], j[open_]
        low, high = np.minimum(x, y)[open_], np.maximum(x, y)[open_]
        np.minimum.at(label, high, low)  # the larger group's first member takes the smaller label
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up
    return changed


def _label_edges(label: np.ndarray) -> np.ndarray:
    """Numbers runs of equal labels, so a range lies in one group if its ends have one number."""
    return np.r_[0, np.cumsum(label[1:] != label[:-1])]
