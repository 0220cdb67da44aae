"""Decode Avro's binary encoding for whole Arrow columns.

A writer schema is compiled into readers once.  Each reader then takes its value from
all rows at a time with numpy: rows keep a position in one shared buffer, so the work
per row is that of array operations and not of Python calls.  Rows that do not hold
exactly one value of the schema are named with a reason and never stop the others.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MISSING, EMPTY, CUT, INVALID, LEFT_OVER = "missing", "empty", "cut short", "invalid", "bytes left over"
REASONS = np.array([None, MISSING, EMPTY, CUT, INVALID, LEFT_OVER], object)


class Rows:
    """The bytes of a column, and for each row where reading stands, ends and what failed."""

    def __init__(self, column: pa.Array) -> None:
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        packed = b"".join(body for body in column.to_pylist() if body)
        self.data = np.append(np.frombuffer(packed, np.uint8), np.uint8(0))
        self.end = np.cumsum(sizes)
        self.at = self.end - sizes
        self.failed = np.where(column.is_null().to_numpy(zero_copy_only=False), 1, np.where(sizes == 0, 2, 0))

    def fail(self, rows: np.ndarray, reason: str) -> None:
        """Stop reading ``rows``; the first reason counts."""
        self.failed[rows] = np.where(self.failed[rows] == 0, list(REASONS).index(reason), self.failed[rows])
        self.at[rows] = self.end[rows]

    def take(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Step over ``sizes`` bytes of each row and return where they begin; failed rows give none."""
        short = (sizes < 0) | (sizes > self.end[rows] - self.at[rows])
        self.fail(rows[short], CUT)
        sizes[short] = 0
        starts = self.at[rows]
        self.at[rows] += sizes
        return starts

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """Zig-zag coded numbers of one to ten bytes; 0 for failed rows."""
        values, left = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for i in range(10):
            starts = self.take(rows[left], np.ones(len(left), np.int64))
            good = self.failed[rows[left]] == 0
            left, byte = left[good], self.data[starts[good]]
            values[left] |= (byte & np.uint64(127)) << np.uint64(7 * i)
            self.fail(rows[left[byte > 1]] if i == 9 else rows[:0], INVALID)
            left = left[byte > 127]
            if not len(left):
                break
        found = (values >> np.uint64(1)).view(np.int64) ^ -(values & np.uint64(1)).view(np.int64)
        return np.where(self.failed[rows] == 0, found, 0)


Reader = Callable[[Rows, np.ndarray], pa.Array]


def _numbers(kind: pa.DataType, low: int | None = None) -> Reader:
    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        values = rows.longs(at)
        if low is not None:
            rows.fail(at[(values < low) | (values > -low - 1)], INVALID)
            values = np.where(rows.failed[at] == 0, values, 0)
        return pa.array(values, pa.int64()).cast(pa.int32() if low is not None else pa.int64()).cast(kind)
    return read


def _millis(rows: Rows, at: np.ndarray) -> pa.Array:
    values = rows.longs(at)
    rows.fail(at[np.abs(values // 1000) > np.iinfo(np.int64).max // 1_000_000], INVALID)
    return pa.array(np.where(rows.failed[at] == 0, values, 0) * 1000, pa.timestamp("us", "UTC"))


def _fixed_width(dtype: str) -> Reader:
    width = np.dtype(dtype).itemsize

    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        starts = rows.take(at, np.full(len(at), width))
        inside = np.minimum(starts[:, None] + np.arange(width), len(rows.data) - 1)
        return pa.array(np.ascontiguousarray(rows.data[inside]).view(dtype).ravel())
    return read


def _boolean(rows: Rows, at: np.ndarray) -> pa.Array:
    values = rows.data[rows.take(at, np.ones(len(at), np.int64))]
    rows.fail(at[(rows.failed[at] == 0) & (values > 1)], INVALID)
    return pa.array(values == 1)


def _bytes(is_text: bool, width: int | None = None) -> Reader:
    """Byte strings with their length in front, or of a fixed ``width``; text must be valid UTF-8."""
    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        sizes = rows.longs(at) if width is None else np.full(len(at), width)
        starts = rows.take(at, sizes)
        ends = np.cumsum(sizes)
        data = rows.data[np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(at) else 0)].tobytes()
        offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
        found = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(data)])
        if not is_text:
            return found
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            texts = found.to_pylist()
            for i, text in enumerate(texts):
                try:
                    texts[i] = text.decode()
                except UnicodeDecodeError:
                    rows.fail(at[i:i + 1], INVALID)
                    texts[i] = ""
            return pa.array(texts, pa.string())
    return read


def _enum(symbols: list[str]) -> Reader:
    names = pa.array(symbols, pa.string())

    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        values = rows.longs(at)
        unknown = (values < 0) | (values >= len(names))
        rows.fail(at[unknown], INVALID)
        return names.take(pa.array(np.where(unknown, 0, values)))
    return read


def _optional(branches: list, kinds: dict) -> tuple[Reader, str]:
    others = [branch for branch in branches if branch != "null"]
    if len(others) != 1 or len(branches) > 2:
        raise ValueError(f"unions may hold null and one other type, not {branches}")
    value, kind = _compile(others[0], kinds)
    held = branches.index(others[0])

    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        branch = rows.longs(at)
        rows.fail(at[(branch < 0) | (branch >= len(branches))], INVALID)
        filled = np.flatnonzero((branch == held) & (rows.failed[at] == 0))
        place = np.full(len(at), -1)
        place[filled] = np.arange(len(filled))
        return value(rows, at[filled]).take(pa.array(place, mask=place < 0))
    return read, kind


def _list(item: Reader) -> Reader:
    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        owners, found, left = [], [], np.arange(len(at))
        while len(left):
            counts = rows.longs(at[left])
            block_ends = np.full(len(left), -1)
            sized = np.flatnonzero(counts < 0)
            if len(sized):
                sizes = rows.longs(at[left[sized]])
                block_ends[sized] = rows.at[at[left[sized]]] + sizes
                counts[sized] = -counts[sized]
            # An item takes a byte at least, so a greater count cannot be meant.
            more = (counts < 0) | (counts > rows.end[at[left]] - rows.at[at[left]])
            rows.fail(at[left[more]], CUT)
            going = (rows.failed[at[left]] == 0) & (counts > 0)
            left, counts, block_ends = left[going], counts[going], block_ends[going]
            for i in range(int(counts.max(initial=0))):
                now = left[(counts > i) & (rows.failed[at[left]] == 0)]
                if not len(now):
                    break
                owners.append(now)
                found.append(item(rows, at[now]))
            rows.fail(at[left[(block_ends >= 0) & (rows.at[at[left]] != block_ends)]], INVALID)
            left = left[rows.failed[at[left]] == 0]
        if not found:
            empty = item(rows, at[:0])
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(at) + 1), pa.int32()), empty)
        owner = np.concatenate(owners)
        values = pa.concat_arrays(found).take(pa.array(np.argsort(owner, kind="stable")))
        offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(at))))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return read


def _record(fields: list[dict], kinds: dict) -> tuple[Reader, str]:
    if not fields:
        raise ValueError("records need a field")
    names = [field["name"] for field in fields]
    compiled = [_compile(field["type"], kinds) for field in fields]

    def read(rows: Rows, at: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays([value(rows, at) for value, _ in compiled], names)
    return read, "struct<" + ", ".join(f"`{name}`: {kind}" for name, (_, kind) in zip(names, compiled)) + ">"


def _compile(schema: Any, kinds: dict[str, tuple[Reader, str]]) -> tuple[Reader, str]:
    """A reader for ``schema`` and its Spark type; ``kinds`` holds the types named so far."""
    if isinstance(schema, list):
        return _optional(schema, kinds)
    if isinstance(schema, str):
        schema = {"type": schema}
    kind, logical = schema["type"], schema.get("logicalType")
    if isinstance(kind, (dict, list)):
        return _compile(kind, kinds)
    if kind in kinds:
        return kinds[kind]
    if kind == "record":
        made = _record(schema["fields"], kinds)
    elif kind == "array":
        item, of = _compile(schema["items"], kinds)
        made = _list(item), f"array<{of}>"
    elif kind == "enum":
        made = _enum(schema["symbols"]), "string"
    elif kind == "fixed":
        made = _bytes(False, schema["size"]), "binary"
    else:
        plain = {
            ("long", "timestamp-millis"): (_millis, "timestamp"),
            ("long", "timestamp-micros"): (_numbers(pa.timestamp("us", "UTC")), "timestamp"),
            ("int", "date"): (_numbers(pa.date32(), -1 << 31), "date"),
            ("long", None): (_numbers(pa.int64()), "bigint"), ("int", None): (_numbers(pa.int32(), -1 << 31), "int"),
            ("string", None): (_bytes(True), "string"), ("bytes", None): (_bytes(False), "binary"),
            ("double", None): (_fixed_width("<f8"), "double"), ("float", None): (_fixed_width("<f4"), "float"),
            ("boolean", None): (_boolean, "boolean")}
        if (kind, None) not in plain:
            raise ValueError(f"cannot decode the type {kind}")
        made = plain.get((kind, logical), plain[kind, None])
    if "name" in schema:
        kinds[schema["name"]] = made
    return made


def compile_decoder(json_schema: str) -> tuple[Callable[[pa.Array], tuple[pa.Array, pa.Array]], str]:
    """A function from a binary column to (values, reasons), and the values' Spark type.

    A row has a value if its whole body is exactly one value of the schema, else a null
    and the reason.  Unions hold null and one other type; maps and recursive types are
    not supported and raise ``ValueError`` here.
    """
    read, kind = _compile(json.loads(json_schema), {})

    def decode(column: pa.Array) -> tuple[pa.Array, pa.Array]:
        rows = Rows(column)
        good = np.flatnonzero(rows.failed == 0)
        values = read(rows, good)
        rows.fail(np.flatnonzero(rows.at < rows.end), LEFT_OVER)
        place = np.full(len(column), -1)
        place[good] = np.arange(len(good))
        rejected = rows.failed > 0
        return values.take(pa.array(place, mask=rejected)), pa.array(REASONS[rows.failed], pa.string())

    return decode, kind
