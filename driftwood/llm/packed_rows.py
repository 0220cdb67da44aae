"""Many small values in one row: numpy columns as bytes, for shuffles of fixed-width data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_by_key(keys: np.ndarray, name: str, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per distinct key with the columns' values as bytes; rows are sorted by key."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    packed = [pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(keys[starts], pa.int32()), *packed], [name, *columns])


def unpack(table: pa.Table, name: str, kind: str) -> np.ndarray:
    """All values of a packed column, row after row."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
