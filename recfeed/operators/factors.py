"""Short vectors whose dot products stand for a large symmetric table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


#: Table entries in a row of packed ones, and rows multiplied at once. Both bound a task's memory.
ROW_ENTRIES, ROWS = 256, 256
ENTRY = {"place": np.dtype("<i4"), "other": np.dtype("<i4"), "value": np.dtype("<f8")}


def packed_entries(entries: DataFrame) -> DataFrame:
    """Entries of a table (place, other, value) by place, many in a row as binary columns of the same names."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy().astype(kind) for c, kind in ENTRY.items()]
            begins = range(0, batch.num_rows, ROW_ENTRIES)
            yield pa.RecordBatch.from_arrays([pa.array([c[at : at + ROW_ENTRIES].tobytes() for at in begins], pa.binary()) for c in columns], names=list(ENTRY))

    ordered = entries.select(*ENTRY).repartition("place").sortWithinPartitions("place")
    return ordered.mapInArrow(pack, "place binary, other binary, value binary")


def times(packed: DataFrame, block: np.ndarray) -> np.ndarray:
    """The table of :func:`packed_entries` times ``block``, which has a line per row of the table and few columns."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                place, other, value = (np.frombuffer(b"".join(part.column(c).to_pylist()), kind) for c, kind in ENTRY.items())
                firsts = np.flatnonzero(np.diff(place, prepend=-1))
                lines = np.add.reduceat(value[:, None] * block[other], firsts)
                yield pa.RecordBatch.from_arrays([pa.array(place[firsts]), pa.array(list(lines), pa.list_(pa.float64()))], names=["place", "line"])

    product = packed.mapInArrow(multiply, "place int, line array<double>").toArrow()
    result = np.zeros(block.shape)
    for part in product.to_batches():
        np.add.at(result, part.column("place").to_numpy(), part.column("line").flatten().to_numpy().reshape(-1, block.shape[1]))
    return result


def factors(multiply: Callable[[np.ndarray], np.ndarray], count: int, size: int, steps: int = 12, seed: int = 7) -> np.ndarray:
    """``count`` vectors of ``size`` numbers whose dot products come as near as possible to a symmetric matrix.

    Only products of the matrix with narrow blocks are needed. They span a space
    that holds the matrix's greatest eigenvectors after a few steps (block
    Lanczos, with every block made orthogonal to all before it).
    """
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(count, min(count, size + 8))))[0]
    basis, images = np.zeros((count, 0)), np.zeros((count, 0))
    for _ in range(steps):
        if not block.shape[1]:
            break
        image = multiply(block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        rest = image
        for _ in range(2):
            rest = rest - basis @ (basis.T @ rest)
        left, strength, _ = np.linalg.svd(rest, full_matrices=False)
        block = left[:, strength > 1e-9 * (np.linalg.norm(image) + 1e-300)]
    small = basis.T @ images
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    best = np.argsort(-values)[:size]
    found = basis @ vectors[:, best] * np.sqrt(np.maximum(values[best], 0))
    return np.pad(found, ((0, 0), (0, size - found.shape[1])))
