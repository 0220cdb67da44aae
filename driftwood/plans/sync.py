"""Keeping a downstream copy of a record table in step with its source.

``record_source`` is the master table, ``record_target`` a lagging copy and
``record_changes`` the source's change log (insert, update, delete with an
ordering ``change_seq``).  The jobs insert missing rows, classify
differences, upsert, replicate from the change log and extract what changed
since a committed mark.  Each is a few joins and grouped aggregations on the
key; nothing runs a statement per row.

Every job takes ``(spark, tables)`` plus keyword parameters.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import fields, relational
from driftwood.session import cut_lineage, read_table, work_path
from driftwood.sources import catalog, incremental, ranges

KEY = "record_id"
RECORD_COLUMNS = ["record_id", "created_at", "updated_at", "title", "status", "owner_id",
                  "score", "notes"]
COMPARED_COLUMNS = ["created_at", "updated_at", "title", "status", "owner_id", "score", "notes"]
log = logging.getLogger(__name__)

EXTRACT = "record_id long, change_time timestamp, new_mark timestamp"
# The committed mark that the incremental extract starts from.
CHANGED_SINCE_MARK = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
RANGE_LOWER, RANGE_UPPER, RANGE_COUNT = 0, 10, 5


class DuplicateKeyError(ValueError):
    """The source holds a key more than once, so an upsert would be ambiguous."""


def _source(spark, tables):
    return read_table(spark, tables, "record_source")


def _target(spark, tables):
    return read_table(spark, tables, "record_target")


def _changes(spark, tables):
    return read_table(spark, tables, "record_changes")


def missing_rows(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key the target lacks (matched by name to the target's columns)."""
    return relational.anti_join(source, target.select(*keys), keys).select(*target.columns)


def insert_missing(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """The target after copying in every missing source row; existing rows untouched."""
    return target.unionByName(missing_rows(source, target, keys))


def sync_insert_missing(spark: SparkSession, tables: str) -> DataFrame:
    """record_target with the record_source rows whose key it lacks, which are written beside it."""
    source, target = _source(spark, tables), _target(spark, tables)
    added = cut_lineage(missing_rows(source, target, [KEY]), spark, "inserted-records")
    log.info("records scanned: %d, inserted: %d", source.count(), added.count())
    return target.unionByName(added)


SYNC_INSERT_MISSING_SQL = """
SELECT * FROM record_target
UNION ALL
SELECT s.* FROM record_source s WHERE NOT EXISTS (
  SELECT 1 FROM record_target t WHERE t.record_id = s.record_id)
"""


def append_missing(spark: SparkSession, source: DataFrame, target_path: str,
                   keys: list[str]) -> dict[str, int]:
    """Append the missing source rows to the Parquet table at ``target_path``.

    Returns the rows scanned and inserted.  A second run inserts nothing,
    because the rows written by the first are then part of the target.
    """
    target = spark.read.parquet(target_path)
    missing = missing_rows(source, target, keys)
    staged = work_path(spark, "insert-missing")
    missing.write.parquet(staged)
    inserted = spark.read.parquet(staged)
    count = inserted.count()
    if count:
        inserted.write.mode("append").parquet(target_path)
    return {"scanned": source.count(), "inserted": count}


def classify_changes(source: DataFrame, target: DataFrame, key: str,
                     compared: list[str]) -> DataFrame:
    """Per key present in either table: new, target_only, unchanged or changed,
    with the differing columns (null-safe comparison) in name order."""
    s = source.select(key, *[F.col(c).alias(f"s_{c}") for c in compared],
                      F.lit(True).alias("_in_s"))
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in compared],
                      F.lit(True).alias("_in_t"))
    both = s.join(t, key, "full_outer")
    diffs = F.filter(F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in sorted(compared)
    ]), lambda x: x.isNotNull())
    cls = (F.when(F.col("_in_t").isNull(), "new")
           .when(F.col("_in_s").isNull(), "target_only")
           .when(F.size(diffs) == 0, "unchanged").otherwise("changed"))
    return both.select(key, cls.alias("class"),
                       F.when(cls == "changed", diffs).otherwise(F.array().cast("array<string>"))
                       .alias("changed_columns"))


def sync_classify_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each record_id classified as new, unchanged, changed or target_only."""
    return classify_changes(_source(spark, tables), _target(spark, tables), KEY, COMPARED_COLUMNS)


SYNC_CLASSIFY_CHANGES_SQL = """
WITH j AS (
  SELECT coalesce(s.record_id, t.record_id) AS record_id, s.record_id IS NOT NULL AS in_s,
         t.record_id IS NOT NULL AS in_t,
         list_filter([
           CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
           CASE WHEN s.notes IS DISTINCT FROM t.notes THEN 'notes' END,
           CASE WHEN s.owner_id IS DISTINCT FROM t.owner_id THEN 'owner_id' END,
           CASE WHEN s.score IS DISTINCT FROM t.score THEN 'score' END,
           CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
           CASE WHEN s.title IS DISTINCT FROM t.title THEN 'title' END,
           CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END],
           lambda x: x IS NOT NULL) AS diffs
  FROM record_source s FULL OUTER JOIN record_target t ON s.record_id = t.record_id)
SELECT record_id,
  CASE WHEN NOT in_t THEN 'new' WHEN NOT in_s THEN 'target_only'
       WHEN len(diffs) = 0 THEN 'unchanged' ELSE 'changed' END AS class,
  CASE WHEN in_s AND in_t AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when some key occurs twice."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {[dup[0][k] for k in keys]} occurs {dup[0]['count']} times")


def upsert(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows win on every column; target-only rows stay.  Columns by name."""
    src = source.select(*target.columns)
    return relational.anti_join(target, src.select(*keys), keys).unionByName(src)


def sync_upsert_records(spark: SparkSession, tables: str) -> DataFrame:
    """A new snapshot of record_target with record_source upserted (fails on duplicate source keys)."""
    source = _source(spark, tables)
    assert_unique_keys(source, [KEY])
    return cut_lineage(upsert(source, _target(spark, tables), [KEY]), spark, "record-snapshot")


SYNC_UPSERT_RECORDS_SQL = """
SELECT t.* FROM record_target t WHERE NOT EXISTS (
  SELECT 1 FROM record_source s WHERE s.record_id = t.record_id)
UNION ALL
SELECT * FROM record_source
"""


def upsert_snapshot(spark: SparkSession, source: DataFrame, table: str, keys: list[str]) -> str:
    """Upsert into a registered table by writing a new snapshot and repointing it.

    Plain Parquet tables cannot be updated in place, so the merged rows go
    to a fresh folder and the table's location moves there once the write
    has succeeded.  Readers see the old or the new snapshot, never a mix.
    """
    assert_unique_keys(source, keys)
    target = spark.read.table(table)
    merged = upsert(source, target, keys)
    location = work_path(spark, f"{table.replace('.', '_')}-snapshot")
    merged.write.parquet(location)
    catalog.set_location(spark, table, location)
    return location


def sync_range_scan(spark: SparkSession, tables: str, lower: int = RANGE_LOWER,
                    upper: int = RANGE_UPPER, count: int = RANGE_COUNT) -> DataFrame:
    """record_source read in ``count`` key ranges; bounds split work and never filter rows."""
    source = _source(spark, tables)
    return ranges.read_ranges(source, KEY, lower, upper, count).select(*source.columns)


RANGE_SCAN_RECORDS_SQL = "SELECT * FROM record_source"


def compact_changes(changes: DataFrame, key: str = KEY, seq: str = "change_seq") -> DataFrame:
    """The last change per key by sequence, with the number of distinct changes.

    Rows sharing a sequence number are identical copies of one delivery, so
    one hash aggregation over whole rows drops them; the per-key pick is a
    ``max_by`` that pre-aggregates on the map side, so a key with many
    changes costs one row per task.
    """
    once = changes.distinct()
    payload = [c for c in changes.columns if c != key]
    picked = once.groupBy(key).agg(
        F.max_by(F.struct(*payload), F.col(seq)).alias("_last"),
        F.count(F.lit(1)).alias("changes"))
    return picked.select(key, *[F.col("_last").getField(c).alias(c) for c in payload], "changes")


def cdc_compact_changes(spark: SparkSession, tables: str) -> DataFrame:
    """record_changes compacted to the last change per record_id."""
    compacted = compact_changes(_changes(spark, tables))
    return compacted.select("record_id", "change_seq", "op", "changed_at", "created_at", "title",
                            "status", "owner_id", "score", "changes")


CDC_COMPACT_CHANGES_SQL = """
WITH once AS (SELECT DISTINCT * FROM record_changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY change_seq DESC) AS rn,
                  count(*) OVER (PARTITION BY record_id) AS changes FROM once)
SELECT record_id, change_seq, op, changed_at, created_at, title, status, owner_id, score, changes
FROM ranked WHERE rn = 1
"""


def replicate(full_load: DataFrame, changes: DataFrame, key: str = KEY,
              start_seq: int | None = None, image: list[str] | None = None) -> DataFrame:
    """The table after applying the change log to a full load.

    Only changes after ``start_seq`` apply; per key the highest sequence
    wins; inserts and updates set the row to the change's image, deletes
    remove it.  Untouched keys keep their loaded values.
    """
    image = image or ["created_at", "title", "status", "owner_id", "score"]
    applied = changes if start_seq is None else changes.where(F.col("change_seq") > start_seq)
    last = compact_changes(applied.select(key, "change_seq", "op", "changed_at", *image), key)
    untouched = relational.anti_join(full_load, last.select(key), [key]).select(
        key, *image, F.lit(None).cast("bigint").alias("last_change_seq"),
        F.lit(None).cast("timestamp").alias("last_changed_at"))
    live = last.where(F.col("op") != "D").select(
        key, *image, F.col("change_seq").alias("last_change_seq"),
        F.col("changed_at").alias("last_changed_at"))
    return untouched.unionByName(live)


def replicate_changes(spark: SparkSession, tables: str, start_seq: int | None = None) -> DataFrame:
    """record_source replicated through its change log to the current state."""
    return replicate(_source(spark, tables), _changes(spark, tables), KEY, start_seq)


REPLICATE_CHANGES_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY change_seq DESC) AS rn
                 FROM record_changes) WHERE rn = 1)
SELECT record_id, created_at, title, status, owner_id, score, NULL::BIGINT AS last_change_seq,
       NULL::TIMESTAMPTZ AS last_changed_at
FROM record_source s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.record_id = s.record_id)
UNION ALL
SELECT record_id, created_at, title, status, owner_id, score, change_seq, changed_at
FROM last WHERE op <> 'D'
"""


def merge_staging_records(spark: SparkSession, tables: str) -> DataFrame:
    """record_target merged with the staged inserts and updates of the change log."""
    source = _target(spark, tables).select("record_id", "created_at", "title", "status",
                                           "owner_id", "score")
    staging = _changes(spark, tables).where(F.col("op").isin("I", "U")).select(
        "record_id", "created_at", "title", "status", "owner_id", "score")
    return relational.merge_staging(source, staging, [KEY])


MERGE_STAGING_RECORDS_SQL = """
SELECT record_id, created_at, title, status, owner_id, score FROM record_target t
WHERE NOT EXISTS (SELECT 1 FROM record_changes c WHERE c.op IN ('I', 'U') AND c.record_id = t.record_id)
UNION ALL
SELECT record_id, created_at, title, status, owner_id, score FROM record_changes WHERE op IN ('I', 'U')
"""


def changed_since(df: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Rows changed strictly after ``mark`` (change time: updated_at, else created_at),
    with the new mark: the largest change time of the whole table."""
    timed = df.select(KEY, F.coalesce("updated_at", "created_at").alias("change_time"))
    new_mark = timed.agg(F.max("change_time")).scalar()
    selected = timed if mark is None else timed.where(F.col("change_time") > F.lit(mark))
    return selected.withColumn("new_mark", new_mark)


def records_changed_since(spark: SparkSession, tables: str,
                          mark: dt.datetime = CHANGED_SINCE_MARK) -> DataFrame:
    """Extract of record_source after a committed high-water mark, as written, with the new mark."""
    root = work_path(spark, "changed-records")
    state = incremental.HighWaterMark(spark, f"{root}/state", "records_changed_since", "extract")
    state.commit(mark)
    extract_changed(spark, _source(spark, tables), state, f"{root}/extract")
    return extracted(spark, state)


RECORDS_CHANGED_SINCE_SQL = """
WITH t AS (SELECT record_id, coalesce(updated_at, created_at) AS change_time FROM record_source)
SELECT record_id, change_time, (SELECT max(change_time) FROM t) AS new_mark
FROM t WHERE change_time > TIMESTAMPTZ '2025-03-15 00:00:00+00'
"""


def extract_changed(spark: SparkSession, df: DataFrame, state: incremental.HighWaterMark,
                    output: str) -> int:
    """Write rows changed since the committed mark, then commit the new mark.

    Each run writes a folder of its own under ``output``, and the commit names it.  A run
    that stops before its commit is simply repeated: :func:`extracted` never reads what it
    wrote.  Returns the rows written.
    """
    folder = f"{output.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    changed_since(df, state.read()).write.parquet(folder)
    written, mark = spark.read.schema(EXTRACT).parquet(folder).agg(F.count("*"), F.max("change_time")).first()
    if written:
        state.commit(mark, folder)
    return written


def extracted(spark: SparkSession, state: incremental.HighWaterMark) -> DataFrame:
    """All rows of committed extracts."""
    folders = state.folders()
    return spark.read.schema(EXTRACT).parquet(*folders) if folders else spark.createDataFrame([], EXTRACT)


def union_records_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """record_source and record_changes as one frame, columns matched by name."""
    return relational.union_by_name(_source(spark, tables), _changes(spark, tables))


UNION_RECORDS_BY_NAME_SQL = """
SELECT record_id, created_at, updated_at, title, status, owner_id, score, notes,
       NULL::BIGINT AS change_seq, NULL::VARCHAR AS op, NULL::TIMESTAMPTZ AS changed_at FROM record_source
UNION ALL
SELECT record_id, created_at, NULL, title, status, owner_id, score, NULL, change_seq, op, changed_at
FROM record_changes
"""


def split_rows(spark: SparkSession, tables: str) -> DataFrame:
    """record_source split on 10 < score < 50: frame 1 meets both, frame 2 the rest."""
    labelled = fields.label_split(_source(spark, tables), {"score": {">": 10, "<": 50}})
    return labelled.select(KEY, "frame")


SPLIT_ROWS_SQL = """
SELECT record_id, CASE WHEN score > 10 AND score < 50 THEN 1 ELSE 2 END AS frame FROM record_source
"""

MAPPINGS = [
    ("record_id", "long", "id", "long"),
    ("changed_at", "timestamp", "meta.changed", "timestamp"),
    ("OP", "string", "operation", "string"),
    ("score", "double", "score", "decimal(10,2)"),
    ("title", "string", "title", "string"),
    ("absent", "string", "extra", "string"),
]


def apply_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """record_changes mapped to (id, meta.changed, operation, score, title, extra)."""
    return fields.apply_mapping(_changes(spark, tables), MAPPINGS)


APPLY_MAPPING_SQL = """
SELECT record_id AS id, {'changed': changed_at} AS meta, op AS operation,
       CAST(round(score, 2) AS DECIMAL(10,2)) AS score, title, NULL::VARCHAR AS extra
FROM record_changes
"""


def read_catalog_table(spark: SparkSession, tables: str, predicate: str = "status = 'published'") -> DataFrame:
    """record_source registered as a catalog table and read with a pushed-down predicate."""
    name = catalog.register_parquet(spark, "record_source", f"{tables.rstrip('/')}/record_source.parquet")
    return catalog.read_table(spark, name, predicate)


READ_CATALOG_TABLE_SQL = "SELECT * FROM record_source WHERE status = 'published'"


def register_table_with_new_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Create a table from record_target without score and notes, then append
    record_source with every column; new columns are added to the table."""
    first = _target(spark, tables).drop("score", "notes")
    name = catalog.unique_name("records")
    location = work_path(spark, name)
    catalog.write_and_register(spark, first, name, location)
    catalog.write_and_register(spark, _source(spark, tables), name, location)
    return spark.read.table(name)


REGISTER_TABLE_WITH_NEW_COLUMNS_SQL = """
SELECT record_id, created_at, updated_at, title, status, owner_id, NULL::DOUBLE AS score,
       NULL::VARCHAR AS notes FROM record_target
UNION ALL
SELECT * FROM record_source
"""
