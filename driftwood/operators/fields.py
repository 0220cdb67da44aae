"""Projections, filters and field rewrites on frames of nested records.

Every operator returns a new ``DataFrame`` built from column expressions, so
Catalyst can prune columns, push filters to the scan and generate code for
the whole step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions import paths as P
from driftwood.functions.times import utc_format

# Type names accepted in mappings, as written by users, and their Spark SQL spelling.
TYPE_ALIASES = {
    "long": "bigint",
    "int": "int",
    "integer": "int",
    "short": "smallint",
    "byte": "tinyint",
    "string": "string",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
    "timestamp": "timestamp",
    "date": "date",
    "binary": "binary",
    "decimal": "decimal(10,2)",
}


def spark_type(name: str) -> str:
    """The Spark SQL type for a mapping type name; bare ``decimal`` is decimal(10,2)."""
    key = name.strip().lower()
    return TYPE_ALIASES.get(key, key)


def select_fields(df: DataFrame, paths: list[str] | str) -> DataFrame:
    """Keep only the given (possibly nested) paths."""
    return P.select_paths(df, paths)


def drop_fields(df: DataFrame, paths: list[str] | str) -> DataFrame:
    """Remove the given (possibly nested) paths."""
    return P.drop_paths(df, paths)


def split_fields(df: DataFrame, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Two frames with the same rows: the named paths, and everything else."""
    return P.select_paths(df, paths), P.drop_paths(df, paths)


def rename_field(df: DataFrame, old: str, new: str) -> DataFrame:
    """Move the node at path ``old`` to path ``new`` (both full paths), in one projection."""
    names = P.resolve_path(df.schema, old)
    if names is None:
        return df
    value = P.path_column(names)
    new_parts = P.parse_path(new)
    rest = P.drop_columns(df, [old])
    top = new_parts[0]
    if len(new_parts) == 1:
        return df.select(*[c.alias(n) for n, c in rest if n != top], value.alias(top))
    existing = dict(rest)
    if top in existing:
        placed = existing[top].withField(".".join(new_parts[1:]), value)
        return df.select(*[(placed if n == top else c).alias(n) for n, c in rest])
    nested = value
    for name in reversed(new_parts[1:]):
        nested = F.struct(nested.alias(name))
    return df.select(*[c.alias(n) for n, c in rest], nested.alias(top))


def apply_mapping(df: DataFrame, mappings: list[tuple], case_sensitive: bool = False) -> DataFrame:
    """Declarative select, rename and cast in one projection.

    Each mapping is ``(source, target)``, ``(source, target, target_type)`` or
    ``(source, source_type, target, target_type)``.  Targets with dots build
    structs; columns come out in mapping order and unmapped fields are
    dropped.  A missing source gives null, and a value that does not convert
    gives null (``try_cast``).  Source names match case-insensitively unless
    asked otherwise.  On a choice column (a struct of ``__choice_<type>``
    members) a 4-item mapping's source type picks the member.
    """
    from pyspark.sql.types import _parse_datatype_string

    from driftwood.operators.choice import CHOICE_PREFIX, choice_members

    targets: list[tuple[str, Column]] = []
    for mapping in mappings:
        source, target, target_type = _mapping_parts(mapping)
        names = P.resolve_path(df.schema, source, case_sensitive=case_sensitive)
        if names is None:
            value = F.lit(None).cast(spark_type(target_type) if target_type else "string")
        else:
            value = P.path_column(names)
            members = choice_members(P.path_type(df.schema, names))
            if members is not None and len(mapping) == 4:
                # On a choice column the declared source type picks the member.
                member = _parse_datatype_string(spark_type(mapping[1])).typeName()
                value = value.getField(CHOICE_PREFIX + member) if member in members else F.lit(None)
            if target_type:
                value = value.try_cast(spark_type(target_type))
        targets.append((target, value))
    return df.select(*P.nest_columns(targets))


def _mapping_parts(mapping: tuple) -> tuple[str, str, str | None]:
    if len(mapping) == 2:
        return mapping[0], mapping[1], None
    if len(mapping) == 3:
        return mapping[0], mapping[1], mapping[2]
    if len(mapping) == 4:
        return mapping[0], mapping[2], mapping[3]
    raise ValueError(f"a mapping has 2, 3 or 4 items, got {mapping!r}")


def cast_failures(df: DataFrame, mappings: list[tuple], case_sensitive: bool = False) -> Column:
    """Why a row does not fit the mappings' target types, or null when it does.

    A row fails when a present, non-null source value does not convert to
    its target type; a missing source never fails.
    """
    failed = []
    for mapping in mappings:
        source, target, target_type = _mapping_parts(mapping)
        names = P.resolve_path(df.schema, source, case_sensitive=case_sensitive)
        if names is None or target_type is None:
            continue
        value = P.path_column(names)
        bad = value.isNotNull() & value.try_cast(spark_type(target_type)).isNull()
        failed.append(F.when(bad, F.lit(f"{source} is not {target_type}")))
    if not failed:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws("; ", *failed), F.lit(""))


def apply_mapping_strict(frame, mappings: list[tuple], case_sensitive: bool = False,
                         info: str = ""):
    """:func:`apply_mapping` on a :class:`~driftwood.frame.Frame`, sending rows
    whose values do not convert to the error records of step 'apply_mapping'."""
    checked = frame.check("apply_mapping", cast_failures(frame.df, mappings, case_sensitive), info)
    return checked.with_df(apply_mapping(checked.df, mappings, case_sensitive))


COMPARATORS = {
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def condition_from_map(df: DataFrame, conditions: Mapping[str, Mapping[str, object]]) -> Column:
    """``{"age": {">": 10, "<": 20}}`` as one predicate; nulls count as false."""
    predicate = F.lit(True)
    for path, comparisons in conditions.items():
        names = P.resolve_path(df.schema, path)
        column = P.path_column(names) if names else F.lit(None)
        for op, value in comparisons.items():
            if op not in COMPARATORS:
                raise ValueError(f"unknown comparator {op!r}")
            predicate = predicate & COMPARATORS[op](column, F.lit(value))
    return F.coalesce(predicate, F.lit(False))


def split_rows(df: DataFrame, conditions: Mapping[str, Mapping[str, object]]) -> tuple[DataFrame, DataFrame]:
    """Rows meeting every comparison, and all other rows (nulls included)."""
    predicate = condition_from_map(df, conditions)
    return df.where(predicate), df.where(~predicate)


def label_split(df: DataFrame, conditions: Mapping[str, Mapping[str, object]],
                column: str = "frame") -> DataFrame:
    """The split as one frame: ``column`` is 1 for matching rows, else 2."""
    predicate = condition_from_map(df, conditions)
    return df.withColumn(column, F.when(predicate, 1).otherwise(2))


GRANULARITY_PARTS = [
    ("ingest_year", "yyyy"),
    ("ingest_month", "MM"),
    ("ingest_day", "dd"),
    ("ingest_hour", "HH"),
    ("ingest_minute", "mm"),
]


def add_ingestion_time_columns(df: DataFrame, time_column: str | Column | None = None,
                               granularity: str = "hour") -> DataFrame:
    """Append zero-padded UTC year, month, day, hour (and minute) text columns.

    ``granularity`` is one of year, month, day, hour or minute.  Without a
    time column the current time is used.
    """
    order = ["year", "month", "day", "hour", "minute"]
    if granularity not in order:
        raise ValueError(f"granularity must be one of {order}")
    ts = F.current_timestamp() if time_column is None else (
        F.col(time_column) if isinstance(time_column, str) else time_column)
    parts = GRANULARITY_PARTS[: order.index(granularity) + 1]
    return df.withColumns({name: utc_format(ts, pattern) for name, pattern in parts})
