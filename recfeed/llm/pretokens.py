"""Vectorised splitting of text into the pieces a byte-level BPE merges within.

The split is the usual one for byte-level vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is read here as a small automaton over codepoint classes. Each class is a
function from state to state; functions compose associatively, so the state
before every character comes from a prefix scan over whole arrays of
characters instead of a regular expression run per text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

# Character classes. A white-space character followed by a non-space ends its run.
LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX, LAST_BLANK, LAST_SPACE, INNER_SPACE, TEXT_END = range(9)
# States: what the piece read so far can still take in.
CLOSED, IN_LETTERS, IN_NUMBER, IN_OTHER, AFTER_BLANK, IN_SPACES, ONE_MORE, TWO_MORE = range(8)

# Per class: the state after starting a new piece, and the states in which the character joins the open piece.
RULES = {
    LETTER: (IN_LETTERS, {IN_LETTERS: IN_LETTERS, AFTER_BLANK: IN_LETTERS, ONE_MORE: CLOSED, TWO_MORE: ONE_MORE}),
    NUMBER: (IN_NUMBER, {IN_NUMBER: IN_NUMBER, AFTER_BLANK: IN_NUMBER}),
    OTHER: (IN_OTHER, {IN_OTHER: IN_OTHER, AFTER_BLANK: IN_OTHER}),
    SHORT_SUFFIX: (ONE_MORE, {IN_OTHER: IN_OTHER, AFTER_BLANK: IN_OTHER}),
    LONG_SUFFIX: (TWO_MORE, {IN_OTHER: IN_OTHER, AFTER_BLANK: IN_OTHER}),
    LAST_BLANK: (AFTER_BLANK, {}),
    LAST_SPACE: (CLOSED, {}),
    INNER_SPACE: (IN_SPACES, {IN_SPACES: IN_SPACES}),
    TEXT_END: (CLOSED, {}),
}

SCAN_WIDTH = 256


@lru_cache(maxsize=1)
def codepoint_classes() -> np.ndarray:
    """Letter, number, space or other for every codepoint."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", INNER_SPACE)):
        found = "".join(regex.findall(pattern + "+", every))
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of classes can form.

    Returns each function's values (function, state), the composition table
    (first, second), the function of each class, and whether a class starts a
    new piece in a state (class, state).
    """
    single, starts = [], np.ones((len(RULES), 8), bool)
    for kind, (fresh, joins) in RULES.items():
        single.append(tuple(joins.get(state, fresh) for state in range(8)))
        starts[kind, list(joins)] = False
    identity = tuple(range(8))
    known = {identity: 0}
    queue = [identity]
    for f in queue:
        for g in single:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    values = np.array(queue, np.uint8)
    compose = np.empty((len(queue), len(queue)), np.uint16)
    for i, f in enumerate(queue):
        compose[i] = [known[tuple(g[s] for s in f)] for g in queue]
    return values, compose, np.array([known[f] for f in single], np.uint16), starts


def _prefix_functions(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive scan: element i is the composition of functions 0 to i."""
    n = len(functions)
    if n <= SCAN_WIDTH:
        out = functions.copy()
        step = 1
        while step < n:
            out[step:] = compose[out[:-step], out[step:]]
            step *= 2
        return out
    rows = -(-n // SCAN_WIDTH)
    grid = np.zeros(rows * SCAN_WIDTH, functions.dtype)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, SCAN_WIDTH).T)
    for column in range(1, SCAN_WIDTH):
        grid[column] = compose[grid[column - 1], grid[column]]
    before = np.zeros(rows, functions.dtype)
    before[1:] = _prefix_functions(grid[-1], compose)[:-1]
    return compose[before[None, :], grid].T.reshape(-1)[:n]


def _classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of every character; ``ends`` are the positions of the separators between texts."""
    kinds = codepoint_classes()[points]
    kinds[ends] = TEXT_END
    space = kinds == INNER_SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & (kinds[1:] != TEXT_END))
    kinds[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(points == 0x27)
    if len(marks):
        padded = np.pad(points, (0, 2)).astype(np.uint64)
        one, two = padded[marks + 1], padded[marks + 2]
        kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
        pairs = one << np.uint64(32) | two
        kinds[marks[np.isin(pairs, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], np.uint64))]] = LONG_SUFFIX
    return kinds


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Split every text; returns all pieces in order and how many each text has.

    An empty text has no pieces. Joining a text's pieces gives the text back.
    """
    if not texts:
        return [], np.zeros(0, np.int64)
    joined = "\0".join(texts) + "\0"
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _classes(points, ends)
    values, compose, of_class, starts = transition_functions()
    before = np.zeros(len(points), np.uint8)
    before[1:] = values[_prefix_functions(of_class[kinds], compose)[:-1], CLOSED]
    cuts = np.flatnonzero(starts[kinds, before])
    bounds = np.append(cuts, len(points))
    keep = kinds[cuts] != TEXT_END
    pieces = [joined[a:b] for a, b in zip(cuts[keep].tolist(), bounds[1:][keep].tolist(), strict=True)]
    upto = np.searchsorted(cuts[keep], ends)
    return pieces, np.diff(upto, prepend=0)
