"""Words and word shingles of whole batches of texts as 64-bit hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Hashes are the same in every process, so they
can be counted and joined across a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd, so that powers have inverses modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base)]).cumprod() if count else np.zeros(0, np.uint64)


def run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[begin:end]``, equal for equal runs wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), (values * powers(BASE, len(values))).cumsum()])
    return mixed((sums[ends] - sums[begins]) * powers(INVERSE, len(values) + 1)[begins] + (ends - begins).astype(np.uint64))


@dataclass
class Words:
    """Words of a list of texts: bytes, hashes and places, words per text, and the separator after each text."""

    data: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    text_ends: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def words_of(texts: list[str], lower: bool = False) -> Words:
    """Words of every text; ``lower`` folds A-Z and leaves other letters as they are."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    if lower:
        data = LOWER_ASCII[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], WHITE[data]]).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1) - 1
    per_text = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    return Words(data, run_hashes(BYTE_VALUES[data], begins, ends), begins, ends, per_text, text_ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` words have none."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mixed(total * BASE + hashes[k : k + count])
    return total


def text_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes that lie within one text, and the index of each one's first word."""
    text_of = words.text_of
    inside = np.flatnonzero(text_of[: max(0, len(text_of) - size + 1)] == text_of[size - 1 :]) if len(text_of) >= size else np.zeros(0, np.int64)
    return windows(words.hashes, size)[inside], inside
