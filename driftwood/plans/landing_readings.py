"""One readings table for the whole landing feed, and a daily summary kept up to date.

JSON and delimited lines go through the same two steps (they must parse and have an
event time) into one typed table.  Each load writes a folder of its own and then
records it; only recorded folders are read, so a load that stops halfway leaves no
trace and a repeated one adds no line twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import times as T
from driftwood.plans import feed_common as C
from driftwood.plans import feed_loads, feed_reports
from driftwood.session import cut_lineage, work_path
from driftwood.sources.files import path_exists

COLUMNS = feed_loads.READING_COLUMNS
READINGS = ("line_id long, source_id long, event_id string, event_time timestamp, device_id long, reading double, "
            "unit string, event_day date")
REJECTS = "line_id long, step string, record string"
SUMMARY_CUTOFF = dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc)


def tagged_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line but headers with its values and the step it failed, if any.

    Lines of a source that the registry lacks fail the step ``source``.
    """
    sources = C.sources(spark, tables)
    csv = feed_reports.parse_delimited(spark, feed_reports.csv_lines(spark, tables), sources.where("format = 'csv'"))
    csv = feed_reports.csv_values(csv.where(~F.coalesce("is_header", F.lit(False))))
    step = F.when(F.col("is_error"), "parse").when(F.col("event_time").isNull(), "event_time")
    csv = csv.withColumn("step", step).select(*COLUMNS, "step", F.when(step.isNotNull(), F.col("body")).alias("record"))
    unknown = C.lines(spark, tables).join(sources, "source_id", "left_anti").select(
        "line_id", "source_id", F.lit("source").alias("step"), F.col("body").alias("record"))
    return (feed_loads.tagged_readings(spark, tables).unionByName(csv)
            .unionByName(unknown, allowMissingColumns=True))


class ReadingsTable:
    """Readings by event day and quarantined lines under ``root``, load by load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _recorded(self, kind: str, schema: str) -> DataFrame:
        loads = f"{self.root}/loads"
        names = [r["load"] for r in self.spark.read.parquet(loads).collect()] if path_exists(self.spark, loads) else []
        if not names:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(f"{self.root}/{kind}/{name}") for name in sorted(names)]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    def readings(self) -> DataFrame:
        return self._recorded("readings", READINGS)

    def quarantine(self) -> DataFrame:
        return self._recorded("quarantine", REJECTS)

    def load(self, tagged: DataFrame) -> int:
        """Add the lines that no earlier load took; returns how many."""
        seen = self.readings().select("line_id").union(self.quarantine().select("line_id"))
        new = cut_lineage(tagged.join(seen, "line_id", "left_anti").distinct(), self.spark, "new-lines")
        count = new.count()
        if count:
            name = f"load-{uuid.uuid4().hex[:12]}"
            (new.where("step IS NULL").select(*COLUMNS, T.utc_date(F.col("event_time")).alias("event_day"))
             .repartition("event_day", F.pmod("line_id", F.lit(8)))
             .write.partitionBy("event_day").parquet(f"{self.root}/readings/{name}"))
            new.where("step IS NOT NULL").select("line_id", "step", "record").write.parquet(f"{self.root}/quarantine/{name}")
            self.spark.createDataFrame([(name,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return count


def load_landing_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The whole landing feed as one typed readings table."""
    table = ReadingsTable(spark, work_path(spark, "readings"))
    table.load(tagged_lines(spark, tables))
    return table.readings()


LOAD_LANDING_READINGS_SQL = f"""
WITH json_rows AS ({feed_loads.FEED_MAPPED_TABLE_LOAD_SQL}), csv_rows AS ({feed_reports.READ_FEED_CSV_SQL}),
both_formats AS (
  SELECT line_id, source_id, event_id, event_time, device_id, reading, unit FROM json_rows
  UNION ALL
  SELECT DISTINCT line_id, source_id, event_id, event_time, device_id, reading, unit FROM csv_rows WHERE NOT is_error)
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_day FROM both_formats WHERE event_time IS NOT NULL
"""


class DailySummary:
    """Readings per device and day under ``root``; a refresh rewrites only days with new lines.

    Every refresh writes the days it touched to a folder of its own and then records
    which days these are.  A day is read from the last refresh that touched it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _days(self) -> DataFrame:
        path = f"{self.root}/days"
        if path_exists(self.spark, path):
            return self.spark.read.parquet(path)
        return self.spark.createDataFrame([], "event_day date, refresh int, folder string")

    def refresh(self, readings: DataFrame, run: int | None = None) -> int:
        """Bring the summary up to date with ``readings``; returns the number of days written.

        ``run`` numbers this refresh, greater than all before; by default one more than the
        last that wrote a day.
        """
        last, folders = self._days().agg(F.max("refresh"), F.collect_set("folder")).first()
        new = readings
        if folders:
            taken = self.spark.read.parquet(*[f"{folder}/lines" for folder in sorted(folders)])
            new = readings.join(taken, "line_id", "left_anti")
        new = cut_lineage(new.select("line_id", "event_day"), self.spark, "new-readings")
        days = cut_lineage(new.select("event_day").distinct(), self.spark, "new-days")
        count = days.count()
        if count:
            folder = work_path(self.spark, "daily-summary")
            (readings.join(days, "event_day", "left_semi").groupBy("device_id", "event_day")
             .agg(F.count("*").alias("readings"), F.avg("reading").alias("avg_reading"),
                  F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"))
             .write.parquet(f"{folder}/summary"))
            new.select("line_id").write.parquet(f"{folder}/lines")
            (days.select("event_day", F.lit(run or (last or 0) + 1).alias("refresh"), F.lit(folder).alias("folder"))
             .coalesce(1).write.mode("append").parquet(f"{self.root}/days"))
        return count

    def table(self) -> DataFrame:
        """The summary with ``written_by``, the refresh that last wrote the row's day."""
        days = self._days()
        current = days.groupBy("event_day").agg(F.max("refresh").alias("written_by"))
        schema = ("device_id long, event_day date, readings long, avg_reading double, min_reading double, "
                  "max_reading double, written_by int")
        result = self.spark.createDataFrame([], schema)
        for row in days.select("refresh", "folder").distinct().collect():
            part = self.spark.read.parquet(f"{row['folder']}/summary").withColumn("written_by", F.lit(row["refresh"]))
            result = result.unionByName(part)
        return result.join(current, ["event_day", "written_by"], "left_semi").select(*[c.split()[0] for c in schema.split(", ")])


def refresh_daily_readings(spark: SparkSession, tables: str, cutoff: dt.datetime = SUMMARY_CUTOFF) -> DataFrame:
    """Daily readings per device, written for lines received before ``cutoff`` and refreshed with all."""
    readings = cut_lineage(load_landing_readings(spark, tables).where("device_id IS NOT NULL AND reading IS NOT NULL"),
                           spark, "device-readings")
    early = C.lines(spark, tables).where(F.col("received_at") < F.lit(cutoff)).select("line_id")
    summary = DailySummary(spark, work_path(spark, "summary-days"))
    summary.refresh(readings.join(early, "line_id", "left_semi"), run=1)
    summary.refresh(readings, run=2)
    return summary.table()


REFRESH_DAILY_READINGS_SQL = f"""
WITH loaded AS ({LOAD_LANDING_READINGS_SQL}),
arrived AS (SELECT line_id, min(received_at) AS received_at FROM feed_lines GROUP BY line_id),
used AS (SELECT * FROM loaded JOIN arrived USING (line_id) WHERE device_id IS NOT NULL AND reading IS NOT NULL),
late AS (SELECT DISTINCT event_day FROM used WHERE received_at >= TIMESTAMPTZ '2025-03-16 00:00:00+00')
SELECT device_id, event_day, count(*) AS readings, avg(reading) AS avg_reading, min(reading) AS min_reading,
       max(reading) AS max_reading,
       CAST(CASE WHEN event_day IN (SELECT event_day FROM late) THEN 2 ELSE 1 END AS INTEGER) AS written_by
FROM used GROUP BY device_id, event_day
"""
