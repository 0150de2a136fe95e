"""Hashes of any byte range of a text from running sums, for whole batches at once."""

from __future__ import annotations

import numpy as np

from cinelytics.llm.text import once_per_stage

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWER = np.array([*bytes(range(256)).lower()], np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RangeHashes:
    """64-bit polynomial hashes of byte ranges; different seeds are independent."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        values = rng.integers(1, 2**63, 256, dtype=np.uint64)
        base = int(rng.integers(2**40, 2**62)) * 8 + 5 & (1 << 64) - 1
        size = 1 << max(20, len(data).bit_length())  # one size for all usual slices
        terms = values[data]
        terms *= once_per_stage(_powers, base, size)[: len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        self.back = once_per_stage(_powers, pow(base, -1, 1 << 64), size)

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.back[begin])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by their first byte."""
        sums = self.sums
        return mixed((sums[length:] - sums[:-length]) * self.back[: len(sums) - length])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (split at ASCII white space, A-Z in lower case) and its text's index."""
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    space = SPACE[data] if len(data) else np.ones(0, bool)
    edges = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return RangeHashes(data)(begin, end), np.searchsorted(text_ends, begin, side="right")
