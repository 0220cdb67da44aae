"""Python callbacks over records: filter, map and per-partition functions.

Declarative steps never come here; these operators exist for user logic that
only Python can express.  Records cross into Python in Arrow batches
(``mapInArrow``), one batch at a time, so memory per task stays bounded and
there is no per-row serialisation through the JVM.  Each output row carries a
status, so errors become data rather than failed tasks.

A record is a ``dict``: the row's columns, or the object parsed from a JSON
text column when ``json_column`` is given.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from driftwood.session import ship_code_with_tasks

# Exceptions a filter function may raise to drop a record silently.
SILENT_FILTER_ERRORS = (KeyError, ValueError, TypeError)

ship_code_with_tasks()


def _records(batch: pa.RecordBatch, json_column: str | None) -> list[tuple[dict | None, str | None]]:
    """(record, problem) pairs for a batch; problem is set when JSON does not parse."""
    rows = batch.to_pylist()
    if json_column is None:
        maps = [f.name for f in batch.schema if pa.types.is_map(f.type)]
        for row in rows:
            for name in maps:
                if row[name] is not None:
                    row[name] = dict(row[name])
        return [(row, None) for row in rows]
    out = []
    for row in rows:
        text = row.get(json_column)
        try:
            value = json.loads(text) if text is not None else None
        except ValueError as exc:
            out.append((None, f"not JSON: {exc}"))
            continue
        if not isinstance(value, dict):
            out.append((None, "not a JSON object"))
        else:
            out.append((value, None))
    return out


def _status_schema(df: DataFrame, keep: list[str]) -> StructType:
    fields = [df.schema[c] for c in keep]
    return StructType(fields + [StructField("_status", StringType()),
                                StructField("_message", StringType())])


def tag_filter(df: DataFrame, fn: Callable[[dict], object], keep: list[str],
               json_column: str | None = None) -> DataFrame:
    """``keep`` columns plus ``_status`` ('keep', 'drop' or 'error') and ``_message``.

    ``fn`` truthy keeps the record; ``KeyError``, ``ValueError`` and
    ``TypeError`` drop it silently; any other exception makes an error record.
    """
    schema = _status_schema(df, keep)
    cols = list(dict.fromkeys(keep + [json_column])) if json_column else df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, messages = [], []
            for record, problem in _records(batch, json_column):
                if problem is not None:
                    statuses.append("error")
                    messages.append(problem)
                    continue
                try:
                    statuses.append("keep" if fn(record) else "drop")
                    messages.append(None)
                except SILENT_FILTER_ERRORS:
                    statuses.append("drop")
                    messages.append(None)
                except Exception as exc:
                    statuses.append("error")
                    messages.append(f"{type(exc).__name__}: {exc}")
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(statuses, pa.string()), pa.array(messages, pa.string())],
                names=keep + ["_status", "_message"])

    return df.select(*cols).mapInArrow(run, schema)


def filter_records(df: DataFrame, fn: Callable[[dict], object], keep: list[str],
                   json_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept rows, error rows) of a Python predicate over records."""
    tagged = tag_filter(df, fn, keep, json_column)
    kept = tagged.where(F.col("_status") == "keep").drop("_status", "_message")
    errors = tagged.where(F.col("_status") == "error")
    return kept, errors


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        return value if isinstance(value, str) else json.dumps(value)
    return value


def tag_map(df: DataFrame, fn: Callable[[dict], dict | None], result_schema: StructType,
            keep: list[str], json_column: str | None = None) -> DataFrame:
    """``keep`` columns, the result's fields, ``_is_error`` and ``_message``.

    Any exception, or a falsy result (``None``, ``{}``), makes an error
    record whose result fields are null.  Result values are converted to the
    declared field types; a value that does not fit makes an error record.
    """
    out_schema = StructType([df.schema[c] for c in keep] + list(result_schema.fields) + [
        StructField("_is_error", BooleanType()),
        StructField("_message", StringType())])
    cols = list(dict.fromkeys(keep + [json_column])) if json_column else df.columns
    arrow_fields = [(f.name, f.dataType) for f in result_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        arrow_types = [to_arrow_type(t) for _, t in arrow_fields]
        for batch in batches:
            values = {name: [] for name, _ in arrow_fields}
            errors, messages = [], []
            for record, problem in _records(batch, json_column):
                result, message = None, problem
                if problem is None:
                    try:
                        result = fn(record)
                        if not result:
                            result, message = None, "function returned an empty result"
                    except Exception as exc:
                        result, message = None, f"{type(exc).__name__}: {exc}"
                row = {}
                if result is not None:
                    try:
                        for (name, dtype), atype in zip(arrow_fields, arrow_types):
                            row[name] = pa.scalar(_coerce(result.get(name), dtype), atype).as_py()
                    except Exception as exc:
                        row, message = {}, f"result does not fit: {exc}"
                        result = None
                for name, _ in arrow_fields:
                    values[name].append(row.get(name) if result is not None else None)
                errors.append(result is None)
                messages.append(message)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            arrays += [pa.array(values[n], t) for (n, _), t in zip(arrow_fields, arrow_types)]
            arrays += [pa.array(errors, pa.bool_()), pa.array(messages, pa.string())]
            yield pa.RecordBatch.from_arrays(
                arrays, names=keep + [n for n, _ in arrow_fields] + ["_is_error", "_message"])

    return df.select(*cols).mapInArrow(run, out_schema)


def map_partitions(df: DataFrame, fn: Callable[[Iterator[dict]], Iterator[dict]],
                   schema: StructType, with_index: bool = False) -> DataFrame:
    """Run ``fn`` over each partition's records (dicts in, dicts out).

    With ``with_index`` the function also receives the partition number,
    ``fn(index, records)``.
    """
    from pyspark import TaskContext

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                yield from batch.to_pylist()

        ctx = TaskContext.get()
        produced = fn(ctx.partitionId(), records()) if with_index else fn(records())
        chunk = []
        for row in produced:
            chunk.append(row)
            if len(chunk) >= 4096:
                yield pa.RecordBatch.from_pylist(chunk, schema=_arrow_schema(schema))
                chunk = []
        if chunk:
            yield pa.RecordBatch.from_pylist(chunk, schema=_arrow_schema(schema))

    return df.mapInArrow(run, schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)
