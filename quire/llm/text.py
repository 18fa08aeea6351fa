"""Byte-level word splitting shared by the text operators.

Texts are handed to Python as UTF-8 bytes: splitting and lower-casing bytes touches only
ASCII, which is what the word rules ask for, and saves decoding every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: ASCII letters lower-cased, every other ASCII character but digits turned into a blank.
_ALNUM = bytes(
    _UPPER_TO_LOWER.get(c, c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else 0x20) for c in range(256)
)


def utf8(text: str | Column) -> Column:
    """The text column as bytes; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def blank_separated(data: bytes | None) -> list[bytes]:
    """Words between blanks, tabs and line ends (``[^\\x20\\x09-\\x0D]+``)."""
    return (data or b"").split()


def alphanumeric(data: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (data or b"").translate(_ALNUM).split()


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """Rows of 64-bit integer columns, sorted by the first ``keys`` columns, as arrays that
    never split a group of equal keys."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.column_stack([np.asarray(c, dtype="<i8") for c in batch.columns])
        if not len(rows):
            continue
        other = np.flatnonzero((rows[:, :keys] != rows[-1, :keys]).any(axis=1))
        last = other[-1] + 1 if len(other) else 0
        if held and (last or (held[0][0, :keys] != rows[0, :keys]).any()):
            yield np.concatenate([*held, rows[:last]])
            held = []
        elif last:
            yield rows[:last]
        held.append(rows[last:])
    if held:
        yield np.concatenate(held)
