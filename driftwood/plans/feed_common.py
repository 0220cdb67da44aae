"""Shared pieces of the landing-feed jobs.

``feed_lines`` holds one row per delivered line; a redelivered line is an
exact copy with the same ``line_id``.  ``feed_sources`` is the registry of
sources (a few dozen rows that do not grow with the feed) naming each
source's format and, for delimited sources, separator and column list.

The DuckDB fragments at the bottom state the same value rules in SQL; the
SQL statements of the jobs' results are assembled from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import json_values as J
from driftwood.session import read_table, spread_small_input


def lines(spark: SparkSession, tables: str, spread: bool = False) -> DataFrame:
    """The feed.  With ``spread``, an input arriving in fewer splits than
    cores is spread first (for jobs that parse every row without a shuffle)."""
    df = read_table(spark, tables, "feed_lines")
    return spread_small_input(df) if spread else df


def sources(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_sources")


def lines_of_format(spark: SparkSession, tables: str, fmt: str, spread: bool = False) -> DataFrame:
    """Feed rows of sources with the given format, repeats kept."""
    ids = sources(spark, tables).where(F.col("format") == fmt).select("source_id")
    return lines(spark, tables, spread).join(ids, "source_id", "left_semi")


def once_per_line(df: DataFrame) -> DataFrame:
    """One row per line_id.

    Rows sharing a line_id are exact copies (a redelivery), and so are any
    values derived from them; removing duplicate rows that carry line_id is
    therefore removing duplicate lines.  It is a hash aggregation on the
    whole row (no sort), best applied after projecting to the columns a job
    needs.
    """
    return df.distinct()


def with_record(df: DataFrame, body: str = "body", into: str = "rec") -> DataFrame:
    """Add the body parsed as a variant when it is exactly one JSON object, else null.

    For plain projections; the projection computes the parse once however
    many fields read it.
    """
    return df.withColumn(into, J.parse_object(F.col(body)))


def with_parsed_record(df: DataFrame, body: str = "body", into: str = "rec") -> DataFrame:
    """Like :func:`with_record`, for jobs that filter on fields of the record:
    the parse is fenced off so those filters do not parse again."""
    return J.with_parsed_object(df, body, into)


def json_records(spark: SparkSession, tables: str) -> DataFrame:
    """JSON-source lines whose body is one JSON object, with the parsed ``rec``.

    Redelivered copies are still present: callers take the fields they need
    and then remove copies with :func:`once_per_line` on those narrow rows,
    so the shuffle that removes copies moves a few columns instead of whole
    line bodies.  The parse is fenced off (:func:`J.with_parsed_object`) to
    keep filters on ``rec`` from parsing again.
    """
    parsed = with_parsed_record(lines_of_format(spark, tables, "json", spread=True))
    return parsed.where(F.col("rec").isNotNull())


def reading_value(rec: Column) -> Column:
    """``reading`` (key matched without case): a number, numeric text, or an
    object whose ``value`` is either."""
    reading = J.field_ci(rec, "reading")
    inner = J.field(reading, "value")
    return F.coalesce(J.number_or_numeric_string(reading),
                      F.when(J.kind(reading) == "struct", J.number_or_numeric_string(inner)))


def unit_value(rec: Column, case_insensitive: bool = False) -> Column:
    """``unit`` text, or the ``unit`` of an object-valued ``reading``, unchanged."""
    unit = J.field_ci(rec, "unit") if case_insensitive else J.field(rec, "unit")
    reading = J.field_ci(rec, "reading")
    return F.coalesce(J.as_string(unit),
                      F.when(J.kind(reading) == "struct", J.as_string(J.field(reading, "unit"))))


def event_columns(rec: Column, case_insensitive: bool = False) -> dict[str, Column]:
    """The event fields every feed job reads, by the feed's value rules."""
    get = (lambda k: J.field_ci(rec, k)) if case_insensitive else (lambda k: J.field(rec, k))
    device = get("device")
    return {
        "event_id": J.as_string(get("event_id")),
        "event_time": J.iso_or_epoch_millis(get("ts")),
        "device_id": J.integer_or_digit_string(J.field(device, "id")),
        "device_model": J.as_string(J.field(device, "model")),
        "reading": reading_value(rec),
        "unit": unit_value(rec, case_insensitive),
    }


# ---------------------------------------------------------------------------
# DuckDB fragments for SQL statements of the results (tables registered as views).

SQL_JSON_LINES = """
json_lines AS (
  SELECT l.* FROM feed_lines l JOIN feed_sources s ON l.source_id = s.source_id
  WHERE s.format = 'json'),
parsed_all AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM json_lines),
once AS (
  SELECT * FROM parsed_all
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1),
recs AS (SELECT * FROM once WHERE json_type(j) = 'OBJECT')"""

SQL_NUMERIC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def sql_number_or_text(x: str) -> str:
    """DuckDB: a JSON number, or decimal text after trimming, as DOUBLE."""
    return (f"(CASE WHEN json_type({x}) IN ('BIGINT','UBIGINT','DOUBLE') "
            f"THEN json_extract_string({x}, '$')::DOUBLE "
            f"WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string({x}, '$')), "
            f"{SQL_NUMERIC}) THEN trim(json_extract_string({x}, '$'))::DOUBLE END)")


def sql_integer_or_digits(x: str) -> str:
    return (f"(CASE WHEN json_type({x}) IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract_string({x}, '$') AS BIGINT) "
            f"WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(json_extract_string({x}, '$'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string({x}, '$') AS BIGINT) END)")


def sql_string(x: str) -> str:
    return f"(CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') END)"


def sql_long(x: str) -> str:
    return f"(CASE WHEN json_type({x}) IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract_string({x}, '$') AS BIGINT) END)"


def sql_iso_or_millis(x: str) -> str:
    iso = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?'"
    return (f"(CASE WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(json_extract_string({x}, '$'), {iso}) "
            f"THEN TRY_CAST(json_extract_string({x}, '$') AS TIMESTAMPTZ) "
            f"WHEN json_type({x}) IN ('BIGINT','UBIGINT') "
            f"THEN epoch_ms(TRY_CAST(json_extract_string({x}, '$') AS BIGINT)) AT TIME ZONE 'UTC' END)")


def sql_field(j: str, key: str) -> str:
    return f"json_extract({j}, '$.\"{key}\"')"


def sql_field_ci(j: str, key: str) -> str:
    """DuckDB: the exact key if present, else the first key equal ignoring case."""
    return (f"(CASE WHEN json_exists({j}, '$.\"{key}\"') THEN json_extract({j}, '$.\"{key}\"') "
            f"ELSE json_extract({j}, '$.\"' || list_sort(list_filter(json_keys({j}), "
            f"lambda k: lower(k) = '{key.lower()}'))[1] || '\"') END)")


def sql_event_columns(j: str = "j", case_insensitive: bool = False) -> str:
    get = (lambda k: sql_field_ci(j, k)) if case_insensitive else (lambda k: sql_field(j, k))
    reading = sql_field_ci(j, "reading")
    reading_inner = f"json_extract({reading}, '$.value')"
    device = get("device")
    unit = get("unit")
    return f"""
    {sql_string(get('event_id'))} AS event_id,
    {sql_iso_or_millis(get('ts'))} AS event_time,
    {sql_integer_or_digits(f"json_extract({device}, '$.id')")} AS device_id,
    {sql_string(f"json_extract({device}, '$.model')")} AS device_model,
    coalesce({sql_number_or_text(reading)},
             CASE WHEN json_type({reading}) = 'OBJECT' THEN {sql_number_or_text(reading_inner)} END) AS reading,
    coalesce({sql_string(unit)},
             CASE WHEN json_type({reading}) = 'OBJECT' THEN {sql_string(f"json_extract({reading}, '$.unit')")} END) AS unit"""
