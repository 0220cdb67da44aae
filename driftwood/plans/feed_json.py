"""Jobs that read the JSON landing feed: parsing, schema discovery, resolving
multi-type fields, unboxing embedded text and flattening nested records.

Every job takes ``(spark, tables)``; ``tables`` is the folder holding the
Parquet tables.  Lines are parsed once per job into variants; fields are read
by their JSON kind so a value of an unexpected type becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               DoubleType, TimestampType)

from driftwood.functions import json_values as J
from driftwood.operators import choice, nested, schema
from driftwood.plans import feed_common as C

_RECS = f"WITH {C.SQL_JSON_LINES}"


def read_feed_json(spark: SparkSession, tables: str) -> DataFrame:
    """JSON-source rows with their top-level keys; lines that are not one object are errors."""
    parsed = C.with_record(C.lines_of_format(spark, tables, "json", spread=True))
    return parsed.select(
        "line_id", "source_id", F.col("rec").isNull().alias("is_error"),
        F.when(F.col("rec").isNotNull(), J.top_level_keys(F.col("rec"))).alias("keys"))


READ_FEED_JSON_SQL = f"""
{_RECS}
SELECT line_id, source_id, coalesce(json_type(j) <> 'OBJECT', true) AS is_error,
       CASE WHEN json_type(j) = 'OBJECT' THEN list_sort(list_distinct(json_keys(j))) END AS keys
FROM parsed_all
"""


def count_valid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, error rows and valid rows of the JSON feed, repeats counted."""
    parsed = C.with_record(C.lines_of_format(spark, tables, "json", spread=True))
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rec").isNull()).alias("errors"),
    ).select("rows", "errors", (F.col("rows") - F.col("errors")).alias("valid"))


COUNT_VALID_RECORDS_SQL = f"""
{_RECS}
SELECT count(*) AS rows, count(*) FILTER (WHERE coalesce(json_type(j) <> 'OBJECT', true)) AS errors,
       count(*) FILTER (WHERE json_type(j) = 'OBJECT') AS valid
FROM parsed_all
"""


def declared_schema() -> StructType:
    """The schema declared for feed records by :func:`declared_schema_read`."""
    return StructType([
        StructField("event_id", StringType()), StructField("ts", StringType()),
        StructField("reading", DoubleType()), StructField("unit", StringType()),
        StructField("device", StructType([StructField("id", LongType()),
                                          StructField("model", StringType())])),
    ])


def declared_schema_read(spark: SparkSession, tables: str) -> DataFrame:
    """JSON-source rows read against a declared schema, skipping inference.

    A value whose JSON type differs from the declared one is null; a body
    that is not one object is marked corrupt with every field null.
    """
    parsed = C.with_record(C.lines_of_format(spark, tables, "json", spread=True)).withColumn(
        "corrupt", F.col("rec").isNull())
    typed = choice.read_declared(parsed, "rec", declared_schema(), keep=["line_id", "corrupt"])
    return typed.select(
        "line_id", "event_id", "ts", "reading", "unit",
        F.col("device.id").alias("device_id"), F.col("device.model").alias("device_model"),
        "corrupt")


DECLARED_SCHEMA_READ_SQL = f"""
{_RECS}
SELECT line_id,
  {C.sql_string(C.sql_field('j', 'event_id'))} AS event_id,
  {C.sql_string(C.sql_field('j', 'ts'))} AS ts,
  CASE WHEN json_type({C.sql_field('j', 'reading')}) IN ('BIGINT','UBIGINT','DOUBLE')
       THEN json_extract_string({C.sql_field('j', 'reading')}, '$')::DOUBLE END AS reading,
  {C.sql_string(C.sql_field('j', 'unit'))} AS unit,
  {C.sql_long("json_extract(" + C.sql_field('j', 'device') + ", '$.id')")} AS device_id,
  {C.sql_string("json_extract(" + C.sql_field('j', 'device') + ", '$.model')")} AS device_model,
  coalesce(json_type(j) <> 'OBJECT', true) AS corrupt
FROM parsed_all
"""


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return C.json_records(spark, tables)


def _record_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Text of every line that is one JSON object, each line once."""
    lines = C.once_per_line(C.lines_of_format(spark, tables, "json").select("line_id", "body"))
    return lines.where(J.parse_object(F.col("body")).isNotNull())


def infer_feed_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Every (path, JSON type) seen in the feed's records, with how many records hold it."""
    return schema.infer_paths(_record_texts(spark, tables), "body")


def drop_null_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of the feed whose only observed type is null: the fields that get dropped."""
    return schema.null_only_paths(infer_feed_schema(spark, tables))


def resolve_choice_cast(spark: SparkSession, tables: str) -> DataFrame:
    """``reading`` (exact name) resolved by casting every member to double."""
    recs = _records(spark, tables)
    return C.once_per_line(recs.select("line_id", choice.resolve_cast(
        J.field(F.col("rec"), "reading"), "double").alias("reading")))


RESOLVE_CHOICE_CAST_SQL = f"""
{_RECS}
SELECT line_id, {C.sql_number_or_text(C.sql_field('j', 'reading'))} AS reading FROM recs
"""


def resolve_choice_project(spark: SparkSession, tables: str) -> DataFrame:
    """``device.id`` resolved by keeping only JSON integers."""
    recs = _records(spark, tables)
    return C.once_per_line(recs.select("line_id", choice.resolve_project(
        J.field(F.col("rec"), "device", "id"), "long").alias("device_id")))


RESOLVE_CHOICE_PROJECT_SQL = f"""
{_RECS}
SELECT line_id, {C.sql_long("json_extract(" + C.sql_field('j', 'device') + ", '$.id')")} AS device_id
FROM recs
"""


def resolve_choice_struct(spark: SparkSession, tables: str) -> DataFrame:
    """``device.id`` kept as a struct with one member per type (long, string)."""
    recs = _records(spark, tables)
    resolved = choice.resolve_struct(J.field(F.col("rec"), "device", "id"), ["long", "string"],
                                     prefix="id_")
    return C.once_per_line(recs.select("line_id", resolved.alias("id")).select(
        "line_id", "id.id_long", "id.id_string"))


RESOLVE_CHOICE_STRUCT_SQL = f"""
{_RECS}
SELECT line_id,
  {C.sql_long("json_extract(" + C.sql_field('j', 'device') + ", '$.id')")} AS id_long,
  {C.sql_string("json_extract(" + C.sql_field('j', 'device') + ", '$.id')")} AS id_string
FROM recs
"""


def catalog_table_schema() -> StructType:
    """Column types of the catalog table the feed is matched against."""
    return StructType([
        StructField("event_id", StringType()), StructField("ts", TimestampType()),
        StructField("reading", DoubleType()),
        StructField("device", StructType([StructField("id", LongType()),
                                          StructField("model", StringType())])),
        StructField("unit", StringType()),
    ])


def resolve_choice_match_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every multi-type field resolved to the type of the catalog table's column."""
    recs = _records(spark, tables)
    typed = choice.resolve_match_catalog(recs, "rec", catalog_table_schema(), keep=["line_id"])
    return C.once_per_line(typed.select("line_id", "event_id", "ts", "reading",
                                        F.col("device.id").alias("device_id"),
                                        F.col("device.model").alias("device_model"), "unit"))


RESOLVE_CHOICE_MATCH_CATALOG_SQL = f"""
{_RECS}
SELECT line_id,
  {C.sql_string(C.sql_field('j', 'event_id'))} AS event_id,
  {C.sql_iso_or_millis(C.sql_field('j', 'ts'))} AS ts,
  {C.sql_number_or_text(C.sql_field('j', 'reading'))} AS reading,
  {C.sql_integer_or_digits("json_extract(" + C.sql_field('j', 'device') + ", '$.id')")} AS device_id,
  {C.sql_string("json_extract(" + C.sql_field('j', 'device') + ", '$.model')")} AS device_model,
  {C.sql_string(C.sql_field('j', 'unit'))} AS unit
FROM recs
"""


def resolve_all_choices(spark: SparkSession, tables: str, action: str = "cast:string") -> DataFrame:
    """Every top-level field seen with more than one non-null type, resolved by one action.

    The default action turns every value into its text.
    """
    recs = _records(spark, tables)
    found = schema.top_level_kinds(recs, [], "rec")
    multi = (found.where(F.col("type") != "null").groupBy("path")
             .agg(F.count_distinct("type").alias("kinds"))
             .where(F.col("kinds") > 1).orderBy("path"))
    names = sorted((r["path"] for r in multi.collect()), key=lambda n: (n.lower(), n != n.lower(), n))
    return C.once_per_line(choice.resolve_all(recs, "rec", names, action, keep=["line_id"]))


def unbox_json_field(spark: SparkSession, tables: str) -> DataFrame:
    """The ``payload`` text of each record parsed as JSON: fault, retry and message."""
    recs = _records(spark, tables)
    text = J.as_string(J.field(F.col("rec"), "payload"))
    with_text = C.once_per_line(recs.select("line_id", text.alias("payload"))
                                .where(F.col("payload").isNotNull()))
    unboxed = J.with_parsed_object(with_text, "payload", "p")
    p = F.col("p")
    return unboxed.select(
        "line_id", p.isNotNull().alias("ok"),
        J.as_long(J.field(p, "fault")).alias("fault"),
        J.as_long(J.field(p, "detail", "retry")).alias("retry"),
        J.as_string(J.field(p, "detail", "msg")).alias("msg"))


UNBOX_JSON_FIELD_SQL = f"""
{_RECS},
t AS (SELECT line_id, {C.sql_string(C.sql_field('j', 'payload'))} AS payload FROM recs),
u AS (SELECT line_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS p
      FROM t WHERE payload IS NOT NULL)
SELECT line_id, coalesce(json_type(p) = 'OBJECT', false) AS ok,
  CASE WHEN json_type(p) = 'OBJECT' THEN {C.sql_long("json_extract(p, '$.fault')")} END AS fault,
  CASE WHEN json_type(p) = 'OBJECT' THEN {C.sql_long("json_extract(p, '$.detail.retry')")} END AS retry,
  CASE WHEN json_type(p) = 'OBJECT' THEN {C.sql_string("json_extract(p, '$.detail.msg')")} END AS msg
FROM u
"""


def unbox_csv_field(spark: SparkSession, tables: str) -> DataFrame:
    """The ``loc`` text of each record split on ';' into latitude, longitude and zone."""
    recs = _records(spark, tables)
    text = J.as_string(J.field(F.col("rec"), "loc"))
    with_text = C.once_per_line(recs.select("line_id", text.alias("loc"))
                                .where(F.col("loc").isNotNull()))
    unboxed = nested.unbox_csv(with_text, "loc", ["lat", "lon", "zone"], separator=";")
    ok = F.col("loc._fields") == 3
    return unboxed.select(
        "line_id", ok.alias("ok"),
        F.when(ok, J.numeric_text(F.col("loc.lat"))).alias("lat"),
        F.when(ok, J.numeric_text(F.col("loc.lon"))).alias("lon"),
        F.when(ok & (F.col("loc.zone") != ""), F.col("loc.zone")).alias("zone"))


UNBOX_CSV_FIELD_SQL = f"""
{_RECS},
t AS (SELECT line_id, {C.sql_string(C.sql_field('j', 'loc'))} AS loc FROM recs),
s AS (SELECT line_id, list_transform(regexp_extract_all(loc || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda p: CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                       THEN replace(p[2:length(p) - 1], '""', '"') ELSE p END) AS f
      FROM t WHERE loc IS NOT NULL)
SELECT line_id, len(f) = 3 AS ok,
  CASE WHEN len(f) = 3 AND regexp_full_match(trim(f[1]), {C.SQL_NUMERIC}) THEN trim(f[1])::DOUBLE END AS lat,
  CASE WHEN len(f) = 3 AND regexp_full_match(trim(f[2]), {C.SQL_NUMERIC}) THEN trim(f[2])::DOUBLE END AS lon,
  CASE WHEN len(f) = 3 AND f[3] <> '' THEN f[3] END AS zone
FROM s
"""


def infer_and_unnest(spark: SparkSession, tables: str) -> DataFrame:
    """Feed records with every nested struct field lifted to a top-level column named
    by its dotted path (``device.id``, ``attrs.site``).

    The columns and their types come from schema discovery.  A field of one type is
    read as that type, one of whole and other numbers as double, and one of several
    types, like an array, as text.  A name that equals an earlier one but for case
    gets a number behind it.
    """
    kinds: dict[tuple[str, ...], set[str]] = {}
    for row in schema.discover(_record_texts(spark, tables), "body").where("NOT array_contains(steps, '[]')").collect():
        kinds.setdefault(tuple(row["steps"]), set()).add(row["type"])
    readers = {"boolean": J.as_boolean, "long": J.as_long, "double": J.as_number, "string": J.as_string}
    columns, taken = [], {"line_id": 1, "source_id": 1}
    for steps in sorted(kinds):
        found = kinds[steps] - {"null"}
        if found == {"struct"}:
            continue
        number = "double" if found == {"long", "double"} else None
        read = readers.get(number or (min(found) if len(found) == 1 else ""), J.as_text)
        value = J.field(F.col("rec"), *steps)
        if "struct" in found:                       # its fields have columns of their own
            value = F.when(J.kind(value) != "struct", value)
        name = ".".join(steps)
        taken[name.lower()] = taken.get(name.lower(), 0) + 1
        columns.append(read(value).alias(name if taken[name.lower()] == 1 else f"{name}_{taken[name.lower()]}"))
    return C.once_per_line(_records(spark, tables).select("line_id", "source_id", *columns))


def relationalize_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The metrics child table of the relationalized feed: one row per array element."""
    return C.once_per_line(relationalized_tables(_records(spark, tables))["metrics"])


def relationalized_tables(recs: DataFrame) -> dict[str, DataFrame]:
    """Root, tags and metrics tables of parsed records, keyed by line_id."""
    rec = F.col("rec")
    cols = C.event_columns(rec)
    root = recs.select("line_id", "source_id", cols["event_id"].alias("event_id"),
                       cols["event_time"].alias("event_time"),
                       cols["device_id"].alias("device_id"),
                       cols["device_model"].alias("device_model"),
                       cols["reading"].alias("reading"), cols["unit"].alias("unit"),
                       F.col("line_id").alias("tags"), F.col("line_id").alias("metrics"))
    tags = recs.select(F.col("line_id").alias("id"), F.posexplode(
        F.try_variant_get(J.field(rec, "tags"), "$", "array<variant>")).alias("index", "v")
    ).select("id", "index", J.as_string(F.col("v")).alias("val"))
    metrics = recs.select(F.col("line_id").alias("id"), F.posexplode(
        F.try_variant_get(J.field(rec, "metrics"), "$", "array<variant>")).alias("index", "m")
    ).select("id", "index",
             J.as_string(J.field(F.col("m"), "name")).alias("name"),
             J.number_or_numeric_string(J.field(F.col("m"), "value")).alias("value"),
             J.as_long(J.field(F.col("m"), "q")).alias("q"))
    return {"root": root, "tags": tags, "metrics": metrics}


RELATIONALIZE_FEED_SQL = f"""
{_RECS},
m AS (SELECT line_id, json_extract(j, '$.metrics') AS arr FROM recs
      WHERE json_type(j, '$.metrics') = 'ARRAY'),
e AS (SELECT line_id AS id, generate_subscripts(json_extract(arr, '$[*]'), 1) - 1 AS index,
             unnest(json_extract(arr, '$[*]')) AS el FROM m)
SELECT id, CAST(index AS INTEGER) AS index, {C.sql_string("json_extract(el, '$.name')")} AS name,
       {C.sql_number_or_text("json_extract(el, '$.value')")} AS value,
       {C.sql_long("json_extract(el, '$.q')")} AS q
FROM e
"""

FEED_ROOT_SQL = f"""
{_RECS}
SELECT line_id, source_id, {C.sql_event_columns('j')}, line_id AS tags, line_id AS metrics
FROM recs
"""


def _kind_sql(x: str) -> str:
    return (f"CASE json_type({x}) WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' "
            f"WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double' "
            f"WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' END")


_INFER_CTES = f"""
{_RECS},
l1 AS (SELECT line_id, k AS path, json_extract(j, '$."' || k || '"') AS v
       FROM recs, (SELECT unnest(json_keys(j)) AS k)),
l2o AS (SELECT line_id, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v
        FROM l1, (SELECT unnest(json_keys(v)) AS k) WHERE json_type(v) = 'OBJECT'),
l2a AS (SELECT line_id, path || '[]' AS path, unnest(json_extract(v, '$[*]')) AS v
        FROM l1 WHERE json_type(v) = 'ARRAY'),
l2 AS (SELECT * FROM l2o UNION ALL SELECT * FROM l2a),
l3o AS (SELECT line_id, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v
        FROM l2, (SELECT unnest(json_keys(v)) AS k) WHERE json_type(v) = 'OBJECT'),
l3a AS (SELECT line_id, path || '[]' AS path, unnest(json_extract(v, '$[*]')) AS v
        FROM l2 WHERE json_type(v) = 'ARRAY'),
nodes AS (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3o
          UNION ALL SELECT * FROM l3a),
kinds AS (SELECT DISTINCT line_id, path, {_kind_sql('v')} AS type FROM nodes)"""

INFER_FEED_SCHEMA_SQL = f"""{_INFER_CTES}
SELECT path, type, count(*) AS records FROM kinds GROUP BY path, type
"""

DROP_NULL_FIELDS_SQL = f"""{_INFER_CTES}
SELECT path FROM kinds GROUP BY path
HAVING bool_and(type = 'null') AND NOT ends_with(path, '[]')
"""


def schema_conflicts_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing source, the top-level fields seen with more than one non-null
    JSON type, with how many lines hold each type (null included).

    Tells which resolving action each source needs; one pass over the
    records' top-level fields, copies removed on the narrow rows.
    """
    recs = _records(spark, tables).select("line_id", "source_id", "rec")
    exploded = spark.tvf.variant_explode(F.col("rec").outer())
    fields = C.once_per_line(recs.lateralJoin(exploded).select(
        "line_id", "source_id", F.col("key").alias("path"), J.kind(F.col("value")).alias("type")))
    multi = (fields.where(F.col("type") != "null").groupBy("source_id", "path")
             .agg(F.count_distinct("type").alias("kinds")).where(F.col("kinds") > 1))
    return (fields.join(multi, ["source_id", "path"], "left_semi")
            .groupBy("source_id", "path", "type").agg(F.count(F.lit(1)).alias("lines")))


_FIELD_BY_KEY = "json_extract(j, '$.\"' || k || '\"')"

SCHEMA_CONFLICTS_BY_SOURCE_SQL = f"""
{_RECS},
f AS (SELECT DISTINCT line_id, source_id, k AS path, {_kind_sql(_FIELD_BY_KEY)} AS type
      FROM recs, (SELECT unnest(json_keys(j)) AS k)),
m AS (SELECT source_id, path FROM f WHERE type <> 'null' GROUP BY ALL
      HAVING count(DISTINCT type) > 1)
SELECT f.source_id, f.path, f.type, count(*) AS lines
FROM f JOIN m ON f.source_id = m.source_id AND f.path = m.path GROUP BY ALL
"""
