"""Word shingles of whole texts as 64-bit hashes, and their MinHash signatures.

Everything here works on one text at a time with numpy, inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

WORDS = 5

_MIX = np.random.default_rng(0x5EED)
_BYTE_VALUES = _MIX.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = _powers(_BASE, 1 << 16)
        self.down = _powers(_INVERSE, 1 << 16)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up, self.down


_TABLE = _PowerTable()


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` consecutive words.

    A-Z are lower-cased and words end at space, tab and the line-end
    characters. A text with fewer words is one shingle; without a word the
    result is empty. The hash of a run is a polynomial over its bytes, read
    off prefix sums, so the cost is linear in the text for any run length.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    buffer = np.frombuffer(b" ".join(tokens), np.uint8)
    up, down = _TABLE.upto(len(buffer) + 1)
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[buffer] * up[: len(buffer)], out=sums[1:])
    gaps = np.flatnonzero(buffer == 32)
    width = min(words, len(tokens))
    starts = np.concatenate(([0], gaps + 1))[: len(tokens) - width + 1]
    ends = np.concatenate((gaps, [len(buffer)]))[width - 1 :]
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``n`` universal hash functions modulo 2**32."""
    rng = np.random.default_rng(20240517)
    odd = rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd[:, None], rng.integers(0, 2**32, n, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Minimum of each hash function over a non-empty set of shingles."""
    factors, offsets = family
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 256):  # a block of products fits the CPU cache
        np.minimum(least, (factors * values[at : at + 256] + offsets).min(axis=1), out=least)
    return least
