"""Adaptive context-mixing range coder for blocks of token ids.

For every id the coder has two guesses: what followed the last two ids before,
and what followed the last one. An id is coded as "the first guess", "the
second guess", or its bit length and remaining bits. How likely each case is
comes from counts without context mixed with counts per confidence of either
guess. All blocks start from nothing, so many are coded side by side as array
lanes, and any block can be read alone.
"""

from __future__ import annotations

import numpy as np

#: Ids in a block; the mixed counts of a block fit 16 bits.
BLOCK_IDS = 4096
SLOTS = 4096
CONFIDENCE = 4
#: Weights of the counts without context and per confidence of the shorter and longer context.
WEIGHTS = (1, 4, 8)
DIGIT, LOW_BITS = np.uint64(16), np.uint64(32)
LEAST_RANGE = np.uint64(1 << 32)
LOW_MASK = np.uint64((1 << 32) - 1)


class Guesses:
    """Per lane, the id that last followed each hashed context, and how often in a row it was right."""

    def __init__(self, lanes: int) -> None:
        self.base = np.arange(lanes) * SLOTS
        self.ids = np.zeros(lanes * SLOTS, np.uint32)
        self.hits = np.zeros(lanes * SLOTS, np.uint8)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.slot = self.base + ((context * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
        return self.ids[self.slot], self.hits[self.slot]

    def learn(self, ids: np.ndarray, right: np.ndarray, hits: np.ndarray) -> None:
        self.ids[self.slot] = ids
        self.hits[self.slot] = np.where(right, np.minimum(hits + 1, CONFIDENCE - 1), 0)


class Mixer:
    """Predicts the next id's case in every lane and learns from what it was."""

    def __init__(self, lanes: int, id_bits: int) -> None:
        self.cases = id_bits + 3
        self.short, self.long = Guesses(lanes), Guesses(lanes)
        self.lane = np.arange(lanes)
        self.counts = [np.zeros((lanes * states, self.cases), np.uint16) for states in (1, CONFIDENCE, CONFIDENCE)]
        self.last = np.zeros((2, lanes), np.uint64)

    def predict(self) -> np.ndarray:
        """Cumulative counts of the cases, from 0 to the total; a column per lane."""
        self.one, self.sure_one = self.short.look(self.last[1] + np.uint64(1))
        self.two, self.sure_two = self.long.look((self.last[0] << np.uint64(32)) + self.last[1] + np.uint64(1))
        self.rows = [self.lane, self.lane * CONFIDENCE + self.sure_one, self.lane * CONFIDENCE + self.sure_two]
        mixed = np.ones((len(self.lane), self.cases), np.uint16)
        for counts, rows, weight in zip(self.counts, self.rows, WEIGHTS, strict=True):
            mixed += counts[rows] * np.uint16(weight)
        cumulative = np.zeros((self.cases + 1, len(self.lane)), np.uint32)
        np.cumsum(np.ascontiguousarray(mixed.T), axis=0, dtype=np.uint32, out=cumulative[1:])
        return cumulative

    def learn(self, ids: np.ndarray, case: np.ndarray) -> None:
        for counts, rows in zip(self.counts, self.rows, strict=True):
            counts[rows, case] += 1
        self.short.learn(ids, self.one == ids, self.sure_one)
        self.long.learn(ids, self.two == ids, self.sure_two)
        self.last = np.stack([self.last[1], ids.astype(np.uint64)])


def bit_lengths(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def parts(free: np.ndarray, id_bits: int) -> list[tuple[np.uint64, np.ndarray]]:
    """The bits below an id's first one in steps of at most 16: shift and number of bits per lane."""
    return [(np.uint64(shift), np.clip(free - shift, 0, 16).astype(np.uint64)) for shift in ((16, 0) if id_bits > 17 else (0,))]


def encode_blocks(blocks: np.ndarray, id_bits: int) -> list[bytes]:
    """Code every row of ids, each on its own."""
    lanes, length = blocks.shape
    mixer = Mixer(lanes, id_bits)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
    digits = np.zeros((lanes, (3 if id_bits > 17 else 2) * length + 4), np.uint32)
    at = np.zeros(lanes, np.int64)

    def narrow(begin: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        nonlocal low, width, at
        unit = width // total
        low += unit * begin
        width = unit * size
        digits[mixer.lane, at] = low >> LOW_BITS
        full = width < LEAST_RANGE
        low = np.where(full, (low & LOW_MASK) << DIGIT, low)
        width = np.where(full, width << DIGIT, width)
        at += full

    for column in np.ascontiguousarray(blocks.T.astype(np.uint32)):
        cumulative = mixer.predict()
        bits = bit_lengths(column)
        case = np.where(column == mixer.two, 0, np.where(column == mixer.one, 1, bits + 2))
        begin = cumulative[case, mixer.lane].astype(np.uint64)
        narrow(begin, cumulative[case + 1, mixer.lane] - begin, cumulative[-1].astype(np.uint64))
        free = np.where(case > 1, np.maximum(bits - 1, 0), 0)
        for shift, part in parts(free, id_bits):
            span = np.uint64(1) << part
            narrow((column >> shift) & (span - np.uint64(1)), np.ones(lanes, np.uint64), span)
        mixer.learn(column, case)
    for _ in range(3):
        digits[mixer.lane, at] = low >> LOW_BITS
        low = (low & LOW_MASK) << DIGIT
        at += 1
    digits[np.arange(digits.shape[1]) >= at[:, None]] = 0
    while (carry := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    return [row[:n].astype("<u2").tobytes() for row, n in zip(digits, at.tolist(), strict=True)]


def decode_blocks(coded: list[bytes], length: int, id_bits: int) -> np.ndarray:
    """The rows of ``length`` ids that :func:`encode_blocks` coded."""
    lanes = len(coded)
    mixer = Mixer(lanes, id_bits)
    digits = np.zeros((lanes, max(map(len, coded)) // 2 + 2), np.uint64)
    for row, data in zip(digits, coded, strict=True):
        row[: len(data) // 2] = np.frombuffer(data, "<u2")
    code = digits[:, 0] << np.uint64(32) | digits[:, 1] << np.uint64(16) | digits[:, 2]
    width, at = np.full(lanes, 1 << 48, np.uint64), np.full(lanes, 3)
    out = np.zeros((length, lanes), np.uint32)

    def narrow(unit: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
        nonlocal code, width, at
        code = code - unit * begin
        width = unit * size
        full = width < LEAST_RANGE
        code = np.where(full, code << DIGIT | digits[mixer.lane, at], code)
        width = np.where(full, width << DIGIT, width)
        at += full

    for row in out:
        cumulative = mixer.predict()
        unit = width // cumulative[-1]
        value = code // unit
        case = (cumulative[1:-1] <= value.astype(np.uint32)).sum(0)
        begin = cumulative[case, mixer.lane].astype(np.uint64)
        narrow(unit, begin, cumulative[case + 1, mixer.lane] - begin)
        bits = np.maximum(case - 2, 0)
        free = np.maximum(bits - 1, 0)
        plain = np.where(bits > 0, np.uint64(1) << free.astype(np.uint64), np.uint64(0))
        for shift, part in parts(free, id_bits):
            unit = width >> part
            rest = code // unit
            narrow(unit, rest, np.ones(lanes, np.uint64))
            plain |= rest << shift
        row[:] = np.where(case == 0, mixer.two, np.where(case == 1, mixer.one, plain))
        mixer.learn(row, case)
    return out.T
