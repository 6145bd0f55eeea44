"""Small helpers for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column of numbers, one array each; null counts as empty."""
    values = column.values.to_numpy(zero_copy_only=False)
    ends = column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))
