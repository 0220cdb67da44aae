"""How many records stood in each status at the end of every day, from a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.functions.times import utc_date
from driftwood.plans.sync import KEY
from driftwood.session import read_table


def status_days(full_load: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per day and status that a record has at the day's end: ``day``, ``status``, ``records``.

    ``full_load`` is the table before the first change.  At the end of a day a record is as
    the highest ``change_seq`` among its changes up to then left it, whatever their order in
    time.  Days run from the log's first to its last; an empty log gives no rows.

    Changes are first reduced to one per record and day, so a record with very many changes
    is as cheap as others.  Each stay in a status then adds one on the day it begins and takes
    one off on the day it ends; running sums over those few rows give the counts.
    """
    day_number = F.unix_date(utc_date(F.col("changed_at")))
    first, last = changes.agg(F.min(day_number), F.max(day_number)).first()
    start, end = F.lit(first).cast("int"), F.lit(last).cast("int")

    daily = changes.groupBy(KEY, day_number.alias("day")).agg(
        F.max("change_seq").alias("seq"), F.max_by(F.struct("op", "status"), "change_seq").alias("last"))
    before = full_load.select(KEY, (start - 1).alias("day"), F.lit(None).cast("bigint").alias("seq"),
                              F.struct(F.lit("I").alias("op"), "status").alias("last"))
    earlier = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(KEY).orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    stays = (before.unionByName(daily)
             .withColumn("highest", F.max("seq").over(earlier))
             .where(F.col("seq").isNull() | F.col("highest").isNull() | (F.col("seq") > F.col("highest")))
             .withColumn("until", F.min("day").over(later))
             .where(F.col("last.op") != "D")
             .select(F.col("last.status").alias("status"), F.greatest("day", start).alias("day"), "until"))
    steps = stays.select("status", F.explode(F.array(
        F.struct("day", F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))).alias("s"))
    steps = steps.where(F.col("s.day").isNotNull()).groupBy("status", F.col("s.day").alias("day")).agg(F.sum("s.step").alias("step"))

    by_day = Window.partitionBy("status").orderBy("day")
    return (steps.withColumn("records", F.sum("step").over(by_day))
            .withColumn("until", F.coalesce(F.lead("day").over(by_day) - 1, end))
            .where(F.col("records") > 0)
            .select(F.explode(F.sequence("day", "until")).alias("day"), "status", "records")
            .withColumn("day", F.date_from_unix_date("day")))


def daily_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records of record_source per status at the end of every day of its change log."""
    return status_days(read_table(spark, tables, "record_source"), read_table(spark, tables, "record_changes"))


DAILY_STATUS_COUNTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
              FROM record_changes),
latest AS (SELECT day, record_id, arg_max({'op': op, 'status': status}, change_seq) AS last
           FROM days JOIN record_changes ON changed_at::DATE <= day GROUP BY ALL),
state AS (
  SELECT day, last.status AS status FROM latest WHERE last.op <> 'D'
  UNION ALL
  SELECT day, status FROM days, record_source s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.day = days.day AND l.record_id = s.record_id))
SELECT day, status, count(*) AS records FROM state GROUP BY ALL
"""
