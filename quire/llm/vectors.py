"""Integer vectors shared by the embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units of one in integer vectors.
SCALE = 256


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.col(vector).isNotNull() & finite


def quantized(vector: str, scale: int = SCALE) -> Column:
    """The vector in whole units of ``1 / scale``, each component rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Rows of an array column as a matrix; shorter vectors end in zeros."""
    lengths = np.asarray(arrays.value_lengths(), dtype=np.int64)
    flat = np.asarray(arrays.flatten(), dtype=np.int64)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` in the fastest type in which sums up to ``largest`` are exact."""
    return values.astype(np.float64 if largest < 1 << 53 else np.int64 if largest < 1 << 63 else object)


def peak(values: np.ndarray) -> int:
    """The largest absolute value, 0 for an empty array."""
    return max(int(values.max()), -int(values.min())) if values.size else 0


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches in tables of at least ``rows`` rows, the last one excepted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()
