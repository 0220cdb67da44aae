"""Column functions over JSON text, built on Spark's variant type.

Landing records have no fixed schema: the same field may hold a number, a
numeric string, an object or nothing at all.  Spark's own JSON reader folds
conflicting types into ``string`` and hides what each record really held, so
records are parsed into ``VARIANT`` values and every field is read by its
JSON kind.  All functions return ``Column`` expressions; nothing leaves the
JVM and the work stays inside whole-stage code generation.

JSON kinds used throughout: ``null``, ``boolean``, ``long`` (an integer with
no fraction or exponent), ``double`` (any other number, ``20.0`` included), ``string``,
``struct`` (an object) and ``array``.  A missing field has no kind (SQL null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON allows around a value.
JSON_SPACE = " \t\r\n"

# Stands behind a parsed text to show that the text held one value only.
END_MARK = "end of text"

# Milliseconds of the years 1 to 9999, the range of timestamps.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)

# A decimal number written as text, optionally signed, with optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DIGITS = r"^[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_SPACE))


def parse_object(text: Column | str) -> Column:
    """The text parsed as a variant when it is exactly one JSON object, else null.

    Spark's parser stops after the first complete value and ignores what follows,
    so the text is parsed as the first element of an array that a mark closes: a
    second value or junk behind the object leaves the mark out of its place.
    Arrays, scalars, empty and truncated text give null.
    """
    text = _c(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    closed = F.try_variant_get(framed, "$[1]", "string") == END_MARK
    return F.when(_strip(text).startswith("{") & closed, F.try_variant_get(framed, "$[0]", "variant"))


def with_fenced(df, into: str, value: Column):
    """Add column ``into`` holding ``value``, computed exactly once per row.

    The value comes out of a one-element generator, so the optimizer cannot
    copy an expensive expression (a parse, a split) into every filter or
    projection that reads the column.
    """
    return df.select("*", F.explode(F.array(value)).alias(into))


def with_parsed_object(df, text: str, into: str = "rec"):
    """Add ``into``: the text column parsed by :func:`parse_object`, parsed once."""
    return with_fenced(df, into, parse_object(F.col(text)))


def json_path(*keys: str) -> str:
    """A variant path for nested object keys, quoting every key."""
    parts = ["$"]
    for key in keys:
        parts.append("['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "".join(parts)


def field(value: Column, *keys: str) -> Column:
    """The variant at ``keys`` (exact, case-sensitive names); null when absent."""
    return F.try_variant_get(value, json_path(*keys), "variant")


def field_ci(value: Column, key: str) -> Column:
    """A top-level field matched without regard to case.

    The exact spelling wins; otherwise the first key (in sorted order) equal
    ignoring case.  The map of the object is only built when the exact key is
    missing.
    """
    exact = field(value, key)
    as_map = F.try_variant_get(value, "$", "map<string,variant>")
    matches = F.map_filter(as_map, lambda k, v: F.lower(k) == key.lower())
    return F.coalesce(exact, F.try_element_at(F.map_values(matches), F.lit(1)))


# Leading word of ``schema_of_variant`` for each JSON kind.
_KIND_OF_SCHEMA = {
    "VOID": "null", "BOOLEAN": "boolean", "BIGINT": "long", "INT": "long",
    "SMALLINT": "long", "TINYINT": "long", "DECIMAL": "double", "DOUBLE": "double",
    "FLOAT": "double", "STRING": "string", "OBJECT": "struct", "ARRAY": "array",
}


def kind(value: Column) -> Column:
    """The JSON kind of a variant value, or null when the value is missing.

    The variant's schema is computed once and its leading word looked up,
    so the value is referenced a single time.
    """
    lookup = F.create_map(*[F.lit(x) for pair in _KIND_OF_SCHEMA.items() for x in pair])
    # An integer beyond 64 bits is a decimal without a fraction.
    word = F.regexp_extract(F.regexp_replace(F.schema_of_variant(value), r"^DECIMAL\((19|[23]\d),0\)", "BIGINT"),
                            r"^[A-Z]+", 0)
    return F.element_at(lookup, word)


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(value) == "string", F.try_variant_get(value, "$", "string"))


def as_long(value: Column) -> Column:
    """The value when it is a JSON integer, else null."""
    return F.when(kind(value) == "long", F.try_variant_get(value, "$", "bigint"))


def as_number(value: Column) -> Column:
    """The value as double when it is a JSON number of either kind, else null."""
    return F.when(kind(value).isin("long", "double"), F.try_variant_get(value, "$", "double"))


def as_boolean(value: Column) -> Column:
    return F.when(kind(value) == "boolean", F.try_variant_get(value, "$", "boolean"))


def as_text(value: Column) -> Column:
    """Any value as text: strings as they are, numbers and booleans as written,
    objects and arrays as JSON; null for a JSON null."""
    return F.try_variant_get(value, "$", "string")


def numeric_text(text: Column) -> Column:
    """Decimal text (spaces around it allowed) as double, else null."""
    stripped = F.trim(text)
    return F.when(stripped.rlike(NUMERIC_TEXT), stripped.try_cast("double"))


def digit_text(text: Column) -> Column:
    """Text made only of digits as a bigint, else null (leading zeros dropped)."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def number_or_numeric_string(value: Column) -> Column:
    """A JSON number, or a string holding decimal text after trimming."""
    return F.coalesce(as_number(value), numeric_text(as_string(value)))


def integer_or_digit_string(value: Column) -> Column:
    """A JSON integer, or a string made only of digits, as bigint."""
    return F.coalesce(as_long(value), digit_text(as_string(value)))


def iso_or_epoch_millis(value: Column) -> Column:
    """ISO-8601 text as that instant, or a JSON integer as epoch milliseconds."""
    text = as_string(value)
    return F.coalesce(
        iso_timestamp(text),
        epoch_millis(as_long(value)),
    )


def epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null beyond the range of timestamps."""
    return F.when(millis.between(*EPOCH_MILLIS), F.timestamp_millis(millis))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text as a timestamp; null for any other text.

    Text without a zone is read as UTC, whatever the session's zone.
    """
    has_zone = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"),
        zoned.try_cast("timestamp"),
    )


def text_timestamp(text: Column) -> Column:
    """Delimited-field time: ISO-8601 text, or digits read as epoch milliseconds."""
    return F.coalesce(iso_timestamp(text), epoch_millis(digit_text(text)))


def top_level_keys(value: Column) -> Column:
    """Distinct top-level keys of an object, sorted by code point."""
    return F.array_sort(F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")))
