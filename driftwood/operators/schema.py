"""Discovering the union of record shapes.

Every record is walked to its last container, however deep, and reduced to the
distinct (path, JSON type) pairs it holds.  Tasks add those up before anything is
shuffled, so the shuffle moves one row per pair and task, not per record.  Object
fields add ``.name`` to the path and array elements add ``[]``.  No types are
widened: a field that is an integer in one record and a fraction in another is
reported with both.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NullType, StructType

from driftwood.functions import json_values as J
from driftwood.session import ship_code_with_tasks

JSON_TYPES = {type(None): "null", bool: "boolean", int: "long", float: "double", str: "string",
              dict: "struct", list: "array"}


def record_paths(text: str) -> set[tuple[tuple[str, ...], str]]:
    """The distinct (steps, JSON type) pairs of one record; ``[]`` is the step to an element."""
    # Only the types of numbers matter, so their values are not read.
    found, open_values = set(), [((), json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0))]
    while open_values:
        steps, value = open_values.pop()
        for key, child in value.items() if isinstance(value, dict) else (("[]", item) for item in value):
            path = (*steps, key)
            found.add((path, JSON_TYPES[type(child)]))
            if isinstance(child, (dict, list)):
                open_values.append((path, child))
    return found


def joined(steps: tuple[str, ...]) -> str:
    """``("metrics", "[]", "value")`` as ``metrics[].value``."""
    return ".".join(steps).replace(".[]", "[]")


def discover(records: DataFrame, text: str) -> DataFrame:
    """``steps``, ``type`` and ``records`` (how many hold it) over a column of JSON objects.

    The texts must parse; rows are counted as they come, copies included.
    """
    ship_code_with_tasks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total.update(record_paths(value))
        valid = lambda key: key.encode("utf-8", "replace").decode()       # keys may hold half a surrogate pair
        yield pa.RecordBatch.from_arrays(
            [pa.array([[valid(key) for key in steps] for steps, _ in total], pa.list_(pa.string())),
             pa.array([kind for _, kind in total], pa.string()), pa.array(list(total.values()), pa.int64())],
            ["steps", "type", "n"])

    return (records.select(text).mapInArrow(count, "steps array<string>, type string, n long")
            .groupBy("steps", "type").agg(F.sum("n").alias("records")))


def top_level_kinds(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct ``(keys..., path, type)`` of the top-level fields of variant records."""
    exploded = df.sparkSession.tvf.variant_explode(F.col("_v").outer())
    fields = df.select(*keys, F.col(value).alias("_v")).lateralJoin(exploded)
    return fields.select(*keys, F.col("key").alias("path"), J.kind(F.col("value")).alias("type")).distinct()


def infer_paths(records: DataFrame, text: str) -> DataFrame:
    """``(path, type, records)``: how many records hold each path with each type."""
    path = F.regexp_replace(F.array_join("steps", "."), r"\.\[\]", "[]")
    return (discover(records, text).groupBy(path.alias("path"), "type").agg(F.sum("records").alias("records")))


def null_only_paths(inferred: DataFrame) -> DataFrame:
    """Paths whose only observed type is null; array-element paths are kept out."""
    per_path = inferred.groupBy("path").agg(
        F.bool_and(F.col("type") == "null").alias("only_null"))
    return per_path.where(F.col("only_null") & ~F.col("path").endswith("[]")).select("path")


def null_typed_paths(schema: StructType, prefix: str = "") -> list[str]:
    """Paths of ``NullType`` fields, through structs and arrays of structs (not maps).

    ``array<null>`` itself is kept, like the element of a map.
    """
    found = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        dtype = f.dataType
        if isinstance(dtype, NullType):
            found.append(path)
            continue
        while isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, StructType):
            found.extend(null_typed_paths(dtype, path + "."))
    return found


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop fields whose type is null; rows are never dropped."""
    from driftwood.functions import paths as P
    return P.drop_paths(df, null_typed_paths(df.schema))
