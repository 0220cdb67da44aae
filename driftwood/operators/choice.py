"""Resolving fields that hold values of several JSON types ("choices").

A field of a landing record may be a number in one record and text or an
object in the next.  Records are kept as variants until a resolving action
turns each such field into one Spark type:

* ``cast:<type>`` converts every member to the type (numeric text becomes a
  number, ISO text or epoch milliseconds become a timestamp, ...);
* ``project:<kind>`` keeps only values of one JSON kind, others become null;
* ``make_struct`` keeps every kind side by side, one struct member per kind;
* matching a catalog table casts every field to the table column's type.

A declared schema, in contrast, is strict: a value of another JSON type
becomes null (integers still fit floating point columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType,
                               DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType,
                               StructType, TimestampType)

from driftwood.functions import json_values as J
from driftwood.functions.times import utc_date

KINDS = ["null", "boolean", "long", "double", "string", "struct", "array"]


def resolve_cast(value: Column, dtype: DataType | str, only_text: bool = False) -> Column:
    """Convert a variant value of any kind to ``dtype``; what cannot convert is null.

    As a string, any value gives its text; with ``only_text`` only JSON strings do.
    """
    if isinstance(dtype, str):
        from pyspark.sql.types import _parse_datatype_string
        dtype = _parse_datatype_string(dtype)
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return J.number_or_numeric_string(value).try_cast(dtype)
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return J.integer_or_digit_string(value).try_cast(dtype)
    if isinstance(dtype, TimestampType):
        return J.iso_or_epoch_millis(value)
    if isinstance(dtype, DateType):
        return utc_date(J.iso_or_epoch_millis(value))
    if isinstance(dtype, BooleanType):
        text = F.lower(F.trim(J.as_string(value)))
        return F.coalesce(J.as_boolean(value),
                          F.when(text == "true", True).when(text == "false", False))
    if isinstance(dtype, StringType):
        return J.as_string(value) if only_text else J.as_text(value)
    if isinstance(dtype, StructType):
        is_object = J.kind(value) == "struct"
        return F.when(is_object, F.struct(*[
            resolve_cast(J.field(value, f.name), f.dataType, only_text).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(items, lambda x: resolve_cast(x, dtype.elementType, only_text))
    raise ValueError(f"cannot resolve to {dtype.simpleString()}")


def declared(value: Column, dtype: DataType) -> Column:
    """Read a variant strictly by a declared type: other JSON types give null."""
    if isinstance(dtype, StringType):
        return J.as_string(value)
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return J.as_long(value).try_cast(dtype)
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return J.as_number(value).try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return J.as_boolean(value)
    if isinstance(dtype, TimestampType):
        return J.iso_timestamp(J.as_string(value))
    if isinstance(dtype, StructType):
        is_object = J.kind(value) == "struct"
        return F.when(is_object, F.struct(*[
            declared(J.field(value, f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, ArrayType):
        items = F.when(J.kind(value) == "array", F.try_variant_get(value, "$", "array<variant>"))
        return F.transform(items, lambda x: declared(x, dtype.elementType))
    raise ValueError(f"unsupported declared type {dtype.simpleString()}")


def read_declared(df: DataFrame, value: str, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Columns of ``schema`` read strictly from the variant column ``value``."""
    v = F.col(value)
    return df.select(*(keep or []), *[declared(J.field(v, f.name), f.dataType).alias(f.name)
                                      for f in schema.fields])


def resolve_project(value: Column, kind: str) -> Column:
    """Keep values of one JSON kind (``long``, ``double``, ``string``, ...)."""
    readers = {"long": J.as_long, "double": J.as_number, "string": J.as_string,
               "boolean": J.as_boolean}
    if kind not in readers:
        raise ValueError(f"cannot project to {kind!r}")
    return readers[kind](value)


def resolve_struct(value: Column, kinds: list[str], prefix: str = "") -> Column:
    """One struct member per kind; at most one member is non-null."""
    return F.struct(*[resolve_project(value, k).alias(f"{prefix}{k}") for k in kinds])


def resolve(value: Column, action: str) -> Column:
    """Apply a resolving action spelled ``cast:<type>``, ``project:<kind>`` or ``make_struct``."""
    if action.startswith("cast:"):
        return resolve_cast(value, action[5:])
    if action.startswith("project:"):
        return resolve_project(value, action[8:])
    if action == "make_struct":
        return resolve_struct(value, ["boolean", "long", "double", "string"])
    raise ValueError(f"unknown action {action!r}")


def resolve_match_catalog(df: DataFrame, value: str, table_schema: StructType,
                          keep: list[str] | None = None) -> DataFrame:
    """Cast every field of a variant record to the type of the catalog column.

    Text columns take JSON strings only.
    """
    v = F.col(value)
    return df.select(*(keep or []), *[resolve_cast(J.field(v, f.name), f.dataType, True).alias(f.name)
                                      for f in table_schema.fields])


def resolve_all(df: DataFrame, value: str, choices: list[str], action: str,
                keep: list[str] | None = None) -> DataFrame:
    """Apply one action to every multi-type top-level field named in ``choices``.

    Output columns take the field names; a name equal to an earlier one
    ignoring case (``Reading`` after ``reading``) gets a ``_<n>`` suffix so
    that columns stay unambiguous.
    """
    v = F.col(value)
    seen: dict[str, int] = {c.lower(): 1 for c in (keep or [])}
    cols = []
    for name in choices:
        n = seen.get(name.lower(), 0)
        seen[name.lower()] = n + 1
        alias = name if n == 0 else f"{name}_{n + 1}"
        cols.append(resolve(J.field(v, name), action).alias(alias))
    return df.select(*(keep or []), *cols)


CHOICE_PREFIX = "__choice_"


def choice_members(dtype: DataType) -> dict[str, DataType] | None:
    """Member types of a choice struct (``__choice_<type>`` fields), or None."""
    if isinstance(dtype, StructType) and dtype.fields and all(
            f.name.startswith(CHOICE_PREFIX) for f in dtype.fields):
        return {f.name[len(CHOICE_PREFIX):]: f.dataType for f in dtype.fields}
    return None


def resolve_choice_column(col: Column, dtype: DataType, action: str) -> Column:
    """Resolve a typed choice column (a struct of ``__choice_<type>`` members).

    ``cast:<type>`` converts every member and keeps the first non-null;
    ``project:<type>`` keeps one member (others become null);
    ``make_struct`` keeps all members under their type names.
    """
    members = choice_members(dtype)
    if members is None:
        return col.try_cast(action[5:]) if action.startswith("cast:") else col
    if action.startswith("cast:"):
        target = action[5:]
        return F.coalesce(*[col.getField(CHOICE_PREFIX + m).try_cast(target) for m in members])
    if action.startswith("project:"):
        member = action[8:]
        if member not in members:
            return F.lit(None)
        return col.getField(CHOICE_PREFIX + member)
    if action == "make_struct":
        return F.struct(*[col.getField(CHOICE_PREFIX + m).alias(m) for m in members])
    raise ValueError(f"unknown action {action!r}")
