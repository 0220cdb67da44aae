"""Loading the landing feed into tables: mapped loads, relational loads,
Python callbacks, error lineage, samples, partitioned writes, incremental
and streaming ingestion.

Every job takes ``(spark, tables)``.  Jobs that write put their output under
a fresh folder of the shared checkpoint root and return what they wrote,
read back.  Parsed lines are written once before several outputs are
derived from them, so the parse never runs twice and a lost executor only
costs the tasks it ran.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from driftwood.frame import ErrorThresholdExceeded
from driftwood.functions import json_values as J
from driftwood.functions import times as T
from driftwood.operators import fields, records, relational
from driftwood.plans import feed_common as C
from driftwood.plans.feed_json import relationalized_tables
from driftwood.session import cut_lineage, read_table, work_path
from driftwood.sources import catalog, files, incremental
from driftwood.streaming import micro_batch

STAGE_THRESHOLD = 100
TOTAL_THRESHOLD = 250
SAMPLE_PROBABILITY = 0.01
SAMPLE_SEED = 42
INCREMENTAL_CUTOFF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
READING_COLUMNS = ["line_id", "source_id", "event_id", "event_time", "device_id", "reading", "unit"]


STEPS = ("parse", "event_time")


def tagged_readings(spark: SparkSession, tables: str) -> DataFrame:
    """JSON lines mapped onto the readings table's columns, each with its first failing step.

    ``step`` is ``parse`` when the body is not one JSON object, ``event_time`` when its
    ts is neither ISO-8601 text nor epoch milliseconds, else null; ``record`` is the
    text of a failing line.  Keys match without case.  Each line is read and parsed
    once; rows, errors and counts all come from here.  Copies are still present.
    """
    lines = C.with_parsed_record(C.lines_of_format(spark, tables, "json", spread=True))
    values = C.event_columns(F.col("rec"), case_insensitive=True)
    step = F.when(F.col("rec").isNull(), STEPS[0]).when(F.col("event_time").isNull(), STEPS[1])
    return (lines.select("line_id", "source_id", "body", "rec", *[values[c].alias(c) for c in READING_COLUMNS[2:]])
            .withColumn("step", step)
            .select(*READING_COLUMNS, "step", F.when(F.col("step").isNotNull(), F.col("body")).alias("record")))


def accepted(tagged: DataFrame) -> DataFrame:
    """Lines that passed every step, each once."""
    return C.once_per_line(tagged.where(F.col("step").isNull()).select(*READING_COLUMNS))


def rejected(tagged: DataFrame) -> DataFrame:
    """Failing lines with their step and text, each once."""
    return C.once_per_line(tagged.where(F.col("step").isNotNull()).select("line_id", "step", "record"))


def step_counts(errors: DataFrame, stage_threshold: int = STAGE_THRESHOLD,
                total_threshold: int = TOTAL_THRESHOLD) -> DataFrame:
    """Errors per step and the running total, with flags for passed limits; a row per step."""
    steps = errors.sparkSession.createDataFrame(list(enumerate(STEPS)), "position int, step string")
    counts = errors.groupBy("step").agg(F.count("*").alias("n"))
    so_far = Window.orderBy("position")                      # over one row per step
    return (steps.join(counts, "step", "left").withColumn("errors", F.coalesce("n", F.lit(0)))
            .withColumn("total", F.sum("errors").over(so_far))
            .select("step", "errors", "total", (F.col("errors") > stage_threshold).alias("stage_exceeded"),
                    (F.col("total") > total_threshold).alias("total_exceeded")))


def require_few_errors(errors: DataFrame, stage_threshold: int, total_threshold: int) -> None:
    """Raise when a step's errors or their running total pass a limit; 0 sets no limit."""
    if stage_threshold or total_threshold:
        counts = step_counts(errors, stage_threshold or sys.maxsize, total_threshold or sys.maxsize)
        passed = counts.where("stage_exceeded OR total_exceeded").first()
        if passed:
            raise ErrorThresholdExceeded(f"step {passed['step']!r}: {passed['errors']} errors, {passed['total']} in total")


def collect_error_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every failing line with the step where it failed first."""
    return rejected(tagged_readings(spark, tables)).select("line_id", "step")


_STEPS_SQL = f"""
WITH {C.SQL_JSON_LINES},
failing AS (
  SELECT line_id, 'parse' AS step FROM once WHERE coalesce(json_type(j) <> 'OBJECT', true)
  UNION ALL
  SELECT line_id, 'event_time' FROM recs WHERE {C.sql_iso_or_millis(C.sql_field('j', 'ts'))} IS NULL)"""

COLLECT_ERROR_RECORDS_SQL = f"{_STEPS_SQL}\nSELECT line_id, step FROM failing"


def error_counts_by_step(spark: SparkSession, tables: str) -> DataFrame:
    """Errors per step and the running total over the steps."""
    return step_counts(collect_error_records(spark, tables)).select("step", "errors", "total")


ERROR_COUNTS_BY_STEP_SQL = f"""{_STEPS_SQL},
steps AS (SELECT * FROM (VALUES (0, 'parse'), (1, 'event_time')) s(position, step)),
counts AS (SELECT s.position, s.step, count(f.line_id) AS errors
           FROM steps s LEFT JOIN failing f ON f.step = s.step GROUP BY ALL)
SELECT step, errors, CAST(sum(errors) OVER (ORDER BY position) AS BIGINT) AS total FROM counts
"""


def error_threshold_check(spark: SparkSession, tables: str, stage_threshold: int = STAGE_THRESHOLD,
                          total_threshold: int = TOTAL_THRESHOLD) -> DataFrame:
    """Error counts per step with flags for passed per-step and running limits."""
    return step_counts(collect_error_records(spark, tables), stage_threshold, total_threshold)


ERROR_THRESHOLD_CHECK_SQL = f"""
WITH e AS ({ERROR_COUNTS_BY_STEP_SQL})
SELECT step, errors, total, errors > {STAGE_THRESHOLD} AS stage_exceeded,
       total > {TOTAL_THRESHOLD} AS total_exceeded FROM e
"""


def feed_mapped_table_load(spark: SparkSession, tables: str, table: str | None = None,
                           stage_threshold: int = 0, total_threshold: int = 0) -> DataFrame:
    """Load the mapped feed into the catalog table ``table``; return the rows written.

    The table's types decide what values become; without a name, an empty readings
    table is made first.  Rejected lines go to a quarantine folder with their reason;
    the load fails before writing when an error threshold is passed.
    """
    tagged = cut_lineage(tagged_readings(spark, tables), spark, "feed-mapped")
    require_few_errors(rejected(tagged), stage_threshold, total_threshold)
    location = work_path(spark, "readings")
    if table is None:
        table = catalog.unique_name("readings")
        catalog.write_and_register(spark, tagged.limit(0).select(*READING_COLUMNS), table, location)
    rows = cut_lineage(accepted(tagged), spark, "feed-accepted")
    catalog.write_and_register(spark, rows, table, location)
    rejected(tagged).write.parquet(f"{location}_quarantine")
    return rows


FEED_MAPPED_TABLE_LOAD_SQL = f"""
WITH {C.SQL_JSON_LINES},
m AS (SELECT line_id, source_id, {C.sql_event_columns('j', case_insensitive=True)} FROM recs)
SELECT line_id, source_id, event_id, event_time, device_id, reading, unit FROM m
WHERE event_time IS NOT NULL
"""


def hourly_readings_per_source(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum of readings per source by event time."""
    rows = accepted(tagged_readings(spark, tables)).where(F.col("reading").isNotNull())
    return rows.groupBy("source_id", T.utc_trunc("hour", F.col("event_time")).alias("event_hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("avg_reading"),
        F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"))


HOURLY_READINGS_PER_SOURCE_SQL = f"""
WITH m AS ({FEED_MAPPED_TABLE_LOAD_SQL})
SELECT source_id, timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS event_hour,
       count(*) AS readings, avg(reading) AS avg_reading, min(reading) AS min_reading,
       max(reading) AS max_reading
FROM m WHERE reading IS NOT NULL GROUP BY ALL
"""


def device_latest_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's latest reading by event time (ties to the highest line_id)."""
    rows = accepted(tagged_readings(spark, tables)).where(
        F.col("device_id").isNotNull() & F.col("reading").isNotNull())
    latest = relational.latest_per_key(rows.select("device_id", "event_time", "reading", "line_id"),
                                       ["device_id"], ["event_time", "line_id"])
    return latest.select("device_id", "event_time", "reading", "line_id")


DEVICE_LATEST_READING_SQL = f"""
WITH m AS ({FEED_MAPPED_TABLE_LOAD_SQL})
SELECT device_id, event_time, reading, line_id FROM m
WHERE device_id IS NOT NULL AND reading IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, line_id DESC) = 1
"""


def feed_relationalize_load(spark: SparkSession, tables: str, stage_threshold: int = 0,
                            total_threshold: int = 0) -> DataFrame:
    """Load the JSON feed as a root table plus tags and metrics child tables.

    Lines are parsed once and that result is written to the checkpoint
    folder; the thresholds, the quarantine of unparsable lines (with their
    reason) and every table of the collection (each under its own name) are
    all taken from it.  The root table is returned.
    """
    lines = C.with_parsed_record(C.lines_of_format(spark, tables, "json", spread=True))
    staged = cut_lineage(lines.select(
        "line_id", "source_id", "rec", F.when(F.col("rec").isNull(), F.col("body")).alias("record")),
        spark, "feed-parsed")
    errors = C.once_per_line(staged.where(F.col("rec").isNull()).select("line_id", F.lit(STEPS[0]).alias("step"), "record"))
    require_few_errors(errors, stage_threshold, total_threshold)
    out = work_path(spark, "feed-tables")
    tables_by_name = relationalized_tables(staged.where(F.col("rec").isNotNull()))
    # Copies of a line give identical rows in every table.
    files.write_collection({name: C.once_per_line(table.withColumnRenamed("id", "line_id"))
                            for name, table in tables_by_name.items()}, out)
    errors.select("line_id", F.lit("not one JSON object").alias("reason"), "record").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/root")


FEED_RELATIONALIZE_LOAD_SQL = f"""
WITH {C.SQL_JSON_LINES}
SELECT line_id, source_id, {C.sql_event_columns('j')}, line_id AS tags, line_id AS metrics
FROM recs
"""


def _reading_above_20(record: dict) -> bool:
    return record["reading"] > 20


def filter_records_callback(spark: SparkSession, tables: str) -> DataFrame:
    """Records kept by the Python predicate ``record['reading'] > 20``.

    Key, value and type errors drop a record silently.
    """
    recs = C.once_per_line(C.json_records(spark, tables).select("line_id", "body"))
    kept, _ = records.filter_records(recs, _reading_above_20, keep=["line_id", "body"],
                                     json_column="body")
    parsed = C.with_record(kept)
    return parsed.select("line_id", J.as_number(J.field(F.col("rec"), "reading")).alias("reading"))


FILTER_RECORDS_CALLBACK_SQL = f"""
WITH {C.SQL_JSON_LINES}
SELECT line_id, json_extract_string(j, '$.reading')::DOUBLE AS reading FROM recs
WHERE json_type(j, '$.reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_extract_string(j, '$.reading')::DOUBLE > 20
"""


def _event_and_value(record: dict) -> dict:
    return {"event_id": record["event_id"], "value": float(record["reading"])}


MAP_RESULT_SCHEMA = StructType([StructField("event_id", StringType()),
                                StructField("value", DoubleType())])


def map_records_callback(spark: SparkSession, tables: str) -> DataFrame:
    """Each record replaced by ``{event_id, float(reading)}``; failures become error records."""
    recs = C.once_per_line(C.json_records(spark, tables).select("line_id", "body"))
    tagged = records.tag_map(recs, _event_and_value, MAP_RESULT_SCHEMA, keep=["line_id"],
                             json_column="body")
    return tagged.select("line_id", "event_id", "value", F.col("_is_error").alias("is_error"))


def spigot_sample(spark: SparkSession, tables: str, prob: float = SAMPLE_PROBABILITY,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """A random sample of feed_lines written as JSON at a side location, read back."""
    lines = C.lines(spark, tables)
    path = work_path(spark, "spigot")
    files.spigot(lines, path, prob=prob, seed=seed)
    return files.read_json_files(spark, path, lines.schema)


def write_partitioned_files(spark: SparkSession, tables: str) -> DataFrame:
    """feed_lines written as Parquet partitioned by received day, read back."""
    lines = C.lines(spark, tables).withColumn("received_day", T.utc_format(F.col("received_at"), "yyyy-MM-dd"))
    path = work_path(spark, "feed-by-day")
    files.write_files(lines, path, "parquet", partition_by=["received_day"], mode="append")
    return files.read_partitioned(spark, path, lines.schema)


WRITE_PARTITIONED_FILES_SQL = """
SELECT *, strftime(timezone('UTC', received_at), '%Y-%m-%d') AS received_day FROM feed_lines
"""


def _file_batches(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"),
                                          F.max("received_at").alias("_last"))


def incremental_file_load(spark: SparkSession, files_df: DataFrame, state: incremental.ProcessedFiles,
                          target: str, run: int) -> int:
    """Load the files the state has not seen into a folder of ``target``, then commit.

    The commit names the folder, and only named folders are read, so a run that stops
    before it loads nothing and is simply repeated.  Returns the number of files.
    """
    folder = f"load-{uuid.uuid4().hex[:12]}"
    new = state.new_files(files_df).select("file_path", "lines", F.lit(run).alias("run"))
    new.write.parquet(f"{target}/{folder}")
    written = spark.read.parquet(f"{target}/{folder}")
    n = written.count()
    if n:
        state.commit(written, run_id=folder)
    return n


def loaded_files(spark: SparkSession, state: incremental.ProcessedFiles, target: str) -> DataFrame:
    """Rows of all committed loads under ``target``."""
    folders = sorted(row["run_id"] for row in state.committed().select("run_id").distinct().collect())
    return spark.read.schema("file_path string, lines bigint, run int").parquet(*[f"{target}/{f}" for f in folders]) \
        if folders else spark.createDataFrame([], "file_path string, lines bigint, run int")


def feed_incremental_load(spark: SparkSession, tables: str,
                          cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Two runs over the landing files: the first sees files complete before the
    cutoff, the second sees all; each file is loaded exactly once."""
    batches = _file_batches(C.lines(spark, tables))
    root = work_path(spark, "feed-incremental")
    state = incremental.ProcessedFiles(spark, f"{root}/state", "feed_incremental_load", "files")
    target = f"{root}/loaded"
    incremental_file_load(spark, batches.where(F.col("_last") < F.lit(cutoff)), state, target, 1)
    incremental_file_load(spark, batches, state, target, 2)
    return loaded_files(spark, state, target)


FEED_INCREMENTAL_LOAD_SQL = """
SELECT file_path, count(*) AS lines,
       CAST(CASE WHEN max(received_at) < TIMESTAMPTZ '2025-03-15 00:00:00+00' THEN 1 ELSE 2 END AS INTEGER) AS run
FROM feed_lines GROUP BY file_path
"""


def _feed_stream(spark: SparkSession, tables: str) -> DataFrame:
    lines = C.lines(spark, tables)
    return micro_batch.read_stream_files(spark, f"{tables.rstrip('/')}/feed_lines.parquet", "parquet",
                                         lines.schema)


def stream_ingest_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming count of landed lines per source and ingest hour.

    Each micro-batch pre-aggregates to (source, hour, line_id) counts written
    under its batch id, so a re-run batch replaces its own output and a
    restart never double counts; the report sums the batches.
    """
    root = work_path(spark, "ingest-hourly")
    out = f"{root}/batches"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with_hour = fields.add_ingestion_time_columns(batch, "received_at", "hour")
        counted = with_hour.groupBy("source_id", "ingest_year", "ingest_month", "ingest_day",
                                    "ingest_hour", "line_id").agg(F.count(F.lit(1)).alias("n"))
        micro_batch.write_batch(counted, out, batch_id)

    micro_batch.run_with_retries(lambda: micro_batch.for_each_batch(
        _feed_stream(spark, tables), per_batch, f"{root}/checkpoint", available_now=True))
    keys = ["source_id", "ingest_year", "ingest_month", "ingest_day", "ingest_hour"]
    columns = ", ".join(f"{key} {'long' if key == 'source_id' else 'string'}" for key in keys)
    per_line = micro_batch.read_batches(spark, out, f"{columns}, line_id long, n long").groupBy(*keys, "line_id").agg(F.sum("n").alias("n"))
    return per_line.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("lines"),
                                       F.count(F.lit(1)).alias("distinct_lines"))


STREAM_INGEST_HOURLY_COUNTS_SQL = """
SELECT source_id, strftime(timezone('UTC', received_at), '%Y') AS ingest_year,
       strftime(timezone('UTC', received_at), '%m') AS ingest_month,
       strftime(timezone('UTC', received_at), '%d') AS ingest_day,
       strftime(timezone('UTC', received_at), '%H') AS ingest_hour,
       count(*) AS lines, count(DISTINCT line_id) AS distinct_lines
FROM feed_lines GROUP BY ALL
"""

STREAM_TABLE = "line_id long, source_id long, received_at timestamp, event_id string, event_time timestamp"


def feed_stream_load(spark: SparkSession, tables: str, retries: int = micro_batch.DEFAULT_RETRIES) -> DataFrame:
    """Stream the feed into a table, one row per distinct parsed JSON line.

    Redeliveries are dropped by the stream itself (``dropDuplicates`` on
    line_id, whose seen keys live in the checkpointed state store, so no
    batch re-reads the table).  Each batch parses its lines, quarantines bad
    ones and writes under its batch id, so a re-run batch replaces its own
    earlier output.  Failures restart the stream from its checkpoint.
    """
    root = work_path(spark, "feed-stream")
    target, quarantine = f"{root}/table", f"{root}/quarantine"
    json_ids = C.sources(spark, tables).where(F.col("format") == "json").select("source_id")
    stream = _feed_stream(spark, tables).join(json_ids, "source_id", "left_semi") \
        .dropDuplicates(["line_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = C.with_parsed_record(batch)
        bad = parsed.where(F.col("rec").isNull()).select("line_id", F.col("body").alias("record"))
        micro_batch.write_batch(bad, quarantine, batch_id)
        good = parsed.where(F.col("rec").isNotNull()).select(
            "line_id", "source_id", "received_at",
            J.as_string(J.field(F.col("rec"), "event_id")).alias("event_id"),
            J.iso_or_epoch_millis(J.field(F.col("rec"), "ts")).alias("event_time"))
        micro_batch.write_batch(good, target, batch_id)

    state_partitions = spark.sparkContext.defaultParallelism
    micro_batch.run_with_retries(lambda: micro_batch.for_each_batch(
        stream, per_batch, f"{root}/checkpoint", available_now=True,
        state_partitions=state_partitions), retries=retries)
    return micro_batch.read_batches(spark, target, STREAM_TABLE)


FEED_STREAM_LOAD_SQL = f"""
WITH {C.SQL_JSON_LINES}
SELECT line_id, source_id, received_at, {C.sql_string(C.sql_field('j', 'event_id'))} AS event_id,
       {C.sql_iso_or_millis(C.sql_field('j', 'ts'))} AS event_time
FROM recs
"""


def stream_batch_retry(spark: SparkSession, tables: str, failures: int = 1) -> DataFrame:
    """Per-source line counts of a stream whose batch function fails ``failures``
    times before succeeding; the stream is restarted from its checkpoint with
    back-off.  Returns the counts and the number of attempts it took."""
    root = work_path(spark, "retry-stream")
    out = f"{root}/counts"
    seen = {"n": 0}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("source_id").agg(F.count(F.lit(1)).alias("lines"))
        micro_batch.write_batch(counted, out, batch_id)
        if seen["n"] < failures:
            seen["n"] += 1
            raise RuntimeError(f"injected failure {seen['n']} after writing batch {batch_id}")

    attempts = micro_batch.run_with_retries(lambda: micro_batch.for_each_batch(
        _feed_stream(spark, tables), per_batch, f"{root}/checkpoint", available_now=True),
        retries=max(micro_batch.DEFAULT_RETRIES, failures))
    counts = micro_batch.read_batches(spark, out, "source_id long, lines long").groupBy("source_id").agg(F.sum("lines").cast("bigint").alias("lines"))
    return counts.withColumn("attempts", F.lit(attempts))


def apply_mapping_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The declarative record_changes mapping applied to a stream, drained to a table."""
    from driftwood.plans.sync import MAPPINGS
    changes = read_table(spark, tables, "record_changes")
    stream = micro_batch.read_stream_files(spark, f"{tables.rstrip('/')}/record_changes.parquet",
                                           "parquet", changes.schema)
    mapped = fields.apply_mapping(stream, MAPPINGS)
    root = work_path(spark, "mapping-stream")
    query = (mapped.writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(mapped.schema).parquet(f"{root}/out")
