"""Hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes that the tables of hash factors cover; longer texts are hashed in pieces of it.
PIECE = 1 << 20

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@cache
def _factors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, powers of an odd number, and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(PIECE, base, np.uint64)])
        down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(PIECE, pow(base, -1, 1 << 64), np.uint64)])
    return np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64), up, down


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word, from running sums over the bytes."""
    value, up, down = _factors()
    out, at = [], 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + PIECE, "right")))
        if ends[to - 1] - first > PIECE:  # one word longer than a piece: its pieces' hashes, summed up
            cuts = np.arange(first, ends[at], PIECE)
            pieces = _hashes(data, cuts, np.minimum(cuts + PIECE, ends[at]))
            out.append(mix((pieces * up[1 : len(pieces) + 1]).sum(dtype=np.uint64, keepdims=True)))
        else:
            part = data[first : ends[to - 1]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[part] * up[: len(part)], dtype=np.uint64)])
            out.append(mix((sums[ends[at:to] - first] - sums[starts[at:to] - first]) * down[starts[at:to] - first]))
        at = to
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run without ASCII white space), its start and its end."""
    data = np.frombuffer(text, np.uint8)
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    return _hashes(data, starts, ends), starts, ends


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words; none if there are fewer."""
    last = max(0, len(words) - n + 1)
    return mix(sum((words[k : k + last] * np.uint64(2 * k + 3) for k in range(n)), np.zeros(last, np.uint64)))
