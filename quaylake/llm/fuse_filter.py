"""Static binary-fuse filters: about nine bits per key, no false negatives and
one false positive in 256 probes. A filter is built once for a fixed set of
64-bit keys and never changed."""

from __future__ import annotations

import math

import numpy as np

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u8"), ("segments", "<u8")])


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys scrambled with a seed (multiply and shift, wrapping at 64 bits)."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h ^= h >> np.uint64(33)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, one in each of three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    parts = [(h >> np.uint64(shift)) & mask for shift in (0, 18, 36)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + p for i, p in enumerate(parts)]).astype(np.int64)


def _mark(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(23))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys (repeats are allowed)."""
    keys = np.unique(np.asarray(keys).astype(np.uint64))
    n = max(len(keys), 2)
    # Segment length and spare room follow the published parameters for three slots.
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * spare / segment) - 2)
    for seed in range(1, 1000):
        h = _mixed(keys, seed)
        table = _assign(_slots(h, segment, segments), _mark(h), segment * (segments + 2))
        if table is not None:
            return np.array([(seed, segment, segments)], _HEADER).tobytes() + table.tobytes()
        if seed % 8 == 0:  # very small or unlucky sets get more room
            segments += 1 + segments // 8
    raise RuntimeError("no seed gives a filter for these keys")


def _assign(slots: np.ndarray, marks: np.ndarray, size: int) -> np.ndarray | None:
    """Peel keys that are alone in a slot, then fill those slots in reverse."""
    n = slots.shape[1]
    ids = np.arange(n, dtype=np.int64)
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # xor of the keys in each slot: the key itself where one is left
    for row in slots:
        np.bitwise_xor.at(held, row, ids)
    order, done = [], 0
    at = np.flatnonzero(count == 1)
    while len(at):
        own, first = np.unique(held[at], return_index=True)
        order.append((own, at[first]))
        done += len(own)
        for row in slots:
            np.subtract.at(count, row[own], 1)
            np.bitwise_xor.at(held, row[own], own)
        near = np.unique(slots[:, own])
        at = near[count[near] == 1]
    if done < n:
        return None
    table = np.zeros(size, np.uint8)
    for own, slot in reversed(order):
        a, b, c = (table[row[own]] for row in slots)
        table[slot] ^= marks[own] ^ a ^ b ^ c  # the slot itself still holds zero
    return table


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the set, and by chance for one other key in 256."""
    seed, segment, segments = (int(x) for x in np.frombuffer(data, _HEADER, 1)[0])
    table = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize)
    h = _mixed(np.asarray(keys).astype(np.uint64), seed)
    a, b, c = (table[row] for row in _slots(h, segment, segments))
    return (a ^ b ^ c) == _mark(h)
