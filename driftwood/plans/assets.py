"""The daily media-asset copy job and its reports.

``media_assets`` lists uploaded video files waiting to be copied to a second
store (``dest_url`` is null until the copy is done); ``object_listing`` is the
listing of the source store.  The job picks the pending assets created on the
run day or the day before, derives each source and destination key, copies
the objects, writes the new URL back and reports totals.

Object existence is decided by a join with the store's listing instead of a
request per object.  Copied bytes are a table too, written by one Spark job, so
a run is recorded as a whole and a repeated one copies nothing again.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import times as T
from driftwood.functions.object_keys import (destination_key, download_url,
                                             epoch_seconds, key_from_marker)
from driftwood.operators import objects
from driftwood.session import cut_lineage, read_table, work_path
from driftwood.sources.load_log import LoadLog

log = logging.getLogger(__name__)

# Default parameters of the registered jobs.
RUN_DAY = dt.date(2025, 3, 30)
MARKER = "data-collection"
DEST_PREFIX = "intake/"
URL_BASE = "https://media.example.net"
FILES = "path string, content binary"
STATUS = "id long, src_key string, dest_key string, status string, bytes long, dest_url string"


def _assets(spark, tables):
    return read_table(spark, tables, "media_assets")


def _listing(spark, tables):
    return read_table(spark, tables, "object_listing")


def _day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def pending_window(assets: DataFrame, run_day: dt.date) -> DataFrame:
    """Pending assets created on the run day or the day before (UTC, whole days).

    The window is a timestamp range, so the filter reaches the Parquet scan.
    """
    lo = _day_start(run_day - dt.timedelta(days=1))
    hi = _day_start(run_day + dt.timedelta(days=1))
    return assets.where((F.col("created_date") >= F.lit(lo)) & (F.col("created_date") < F.lit(hi))
                        & F.col("dest_url").isNull())


def pending_assets_window(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY) -> DataFrame:
    """Pending assets of the two-day window with creation day and epoch seconds."""
    window = pending_window(_assets(spark, tables), run_day)
    return window.select("id", "video_file", "created_date",
                         T.utc_date(F.col("created_date")).alias("created_day"),
                         epoch_seconds(F.col("created_date")).alias("int_date"))


PENDING_ASSETS_WINDOW_SQL = """
SELECT id, video_file, created_date, CAST(timezone('UTC', created_date) AS DATE) AS created_day,
       CAST(floor(epoch_us(created_date) / 1000000) AS BIGINT) AS int_date
FROM media_assets
WHERE CAST(timezone('UTC', created_date) AS DATE) IN (DATE '2025-03-29', DATE '2025-03-30')
  AND dest_url IS NULL
"""


def with_keys(assets: DataFrame, marker: str = MARKER, prefix: str = DEST_PREFIX,
              base: str = URL_BASE) -> DataFrame:
    """Add src_key, dest_key and the destination URL derived from video_file."""
    src = key_from_marker(F.col("video_file"), marker)
    dest = destination_key(src, prefix)
    return assets.withColumns({"src_key": src, "dest_key": dest,
                               "new_url": download_url(dest, base)})


def rewrite_object_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Source key, destination key and destination URL of every asset."""
    keyed = with_keys(_assets(spark, tables))
    return keyed.select("id", "src_key", "dest_key", F.col("new_url").alias("dest_url"))


_KEYS_SQL = f"""
keyed AS (
  SELECT *, CASE WHEN strpos(video_file, '{MARKER}') > 0
                 THEN substr(video_file, strpos(video_file, '{MARKER}')) END AS src_key
  FROM media_assets)"""

REWRITE_OBJECT_KEYS_SQL = f"""
WITH {_KEYS_SQL}
SELECT id, src_key, '{DEST_PREFIX}automate/' || src_key AS dest_key,
       '{URL_BASE}/{DEST_PREFIX}automate/' || src_key AS dest_url
FROM keyed
"""


def plan_copy(window: DataFrame, listing: DataFrame) -> DataFrame:
    """Status per pending asset from the store's listing: bad_key, missing or copied."""
    keyed = with_keys(window)
    found = listing.select(F.col("path").alias("src_key"), F.col("size_bytes").alias("_size"))
    joined = keyed.join(found, "src_key", "left")
    status = (F.when(F.col("src_key").isNull(), "bad_key")
              .when(F.col("_size").isNull(), "missing").otherwise("copied"))
    return joined.select(
        "id", "src_key", "dest_key", status.alias("status"),
        F.when(status == "copied", F.col("_size")).alias("bytes"),
        F.when(status == "copied", F.col("new_url")).alias("dest_url"))


class SecondStore:
    """Copied files with their bytes, and one status row per asset and run, under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.log = spark, LoadLog(spark, root)

    def files(self) -> DataFrame:
        """``path`` and ``content`` of every copied file."""
        return self.log.read("files", FILES)

    def statuses(self) -> DataFrame:
        return self.log.read("status", STATUS)

    def copy(self, pending: DataFrame, listing: DataFrame, source: DataFrame) -> DataFrame:
        """Copy the files of ``pending`` assets that no earlier run copied; one status row each.

        ``source`` holds ``path`` and ``content`` of the first store.  A listed file that it
        lacks gives the status ``failed`` and stops nothing.  Statuses come from the files
        as written, and both count once the run is recorded: a stopped run is repeated.
        """
        done = self.statuses().where("status = 'copied'").select("id")
        planned = cut_lineage(plan_copy(pending.join(done, "id", "left_anti"), listing), self.spark, "planned-copies")
        keys = planned.where("status = 'copied'").select("src_key", "dest_key").distinct()
        folder = f"copy-{uuid.uuid4().hex[:12]}"
        (source.join(keys, F.col("path") == F.col("src_key")).select(F.col("dest_key").alias("path"), "content")
         .write.parquet(f"{self.log.root}/{folder}/files"))
        written = self.spark.read.schema(FILES).parquet(f"{self.log.root}/{folder}/files").select(
            F.col("path").alias("dest_key"), F.lit(True).alias("written")).distinct()
        lost = (F.col("status") == "copied") & F.col("written").isNull()
        (planned.join(written, "dest_key", "left").select(
            "id", "src_key", "dest_key", F.when(lost, "failed").otherwise(F.col("status")).alias("status"),
            F.when(~lost, F.col("bytes")).alias("bytes"), F.when(~lost, F.col("dest_url")).alias("dest_url"))
         .write.parquet(f"{self.log.root}/{folder}/status"))
        self.log.record(folder, folder)
        return self.spark.read.schema(STATUS).parquet(f"{self.log.root}/{folder}/status")


def copy_status(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY,
                source_root: str | None = None, dest_root: str | None = None) -> DataFrame:
    """Copy the pending assets of the window; one status row each.

    The bytes come from the table ``source_files`` and go to a store of this run's own.
    With ``source_root`` and ``dest_root`` files are copied between those folders instead
    ('failed' marks a transfer error).  Statuses are written once, so later uses never
    copy again.
    """
    window = pending_window(_assets(spark, tables), run_day)
    if source_root is None or dest_root is None:
        store = SecondStore(spark, work_path(spark, "second-store"))
        return store.copy(window, _listing(spark, tables), read_table(spark, tables, "source_files"))
    planned = plan_copy(window, _listing(spark, tables))
    to_copy = planned.where(F.col("src_key").isNotNull())
    copied = objects.copy_objects(to_copy, source_root, dest_root)
    result = planned.drop("status", "bytes").join(copied.drop("error"), "id", "left").select(
        "id", "src_key", "dest_key",
        F.coalesce(F.col("status"), F.lit("bad_key")).alias("status"),
        F.when(F.col("status") == "copied", F.col("bytes")).alias("bytes"),
        F.when(F.col("status") == "copied", F.col("dest_url")).alias("dest_url"))
    return cut_lineage(result, spark, "asset-copy-status")


def copy_pending_assets(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY) -> DataFrame:
    """Daily copy job: status, bytes and new URL of every pending asset of the window."""
    return copy_status(spark, tables, run_day)


COPY_PENDING_ASSETS_SQL = f"""
WITH {_KEYS_SQL},
w AS (SELECT * FROM keyed WHERE dest_url IS NULL AND
      CAST(timezone('UTC', created_date) AS DATE) IN (DATE '2025-03-29', DATE '2025-03-30')),
j AS (SELECT w.id, w.src_key, o.size_bytes FROM w LEFT JOIN object_listing o ON o.path = w.src_key)
SELECT id, src_key, '{DEST_PREFIX}automate/' || src_key AS dest_key,
  CASE WHEN src_key IS NULL THEN 'bad_key' WHEN size_bytes IS NULL THEN 'missing' ELSE 'copied' END AS status,
  size_bytes AS bytes,
  CASE WHEN size_bytes IS NOT NULL THEN '{URL_BASE}/{DEST_PREFIX}automate/' || src_key END AS dest_url
FROM j
"""


def write_back(assets: DataFrame, status: DataFrame) -> DataFrame:
    """Assets with the new URL stored where the copy succeeded; all else unchanged."""
    done = status.where(F.col("status") == "copied").select(
        "id", F.col("dest_url").alias("_new_url"))
    joined = assets.join(done, "id", "left")
    return joined.select(*[F.coalesce("_new_url", "dest_url").alias("dest_url") if c == "dest_url"
                           else F.col(c) for c in assets.columns])


def asset_write_back(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY) -> DataFrame:
    """media_assets after writing the new URL back for copied assets."""
    return write_back(_assets(spark, tables), copy_status(spark, tables, run_day))


ASSET_WRITE_BACK_SQL = f"""
WITH c AS ({COPY_PENDING_ASSETS_SQL})
SELECT a.id, a.video_file, a.created_date,
       CASE WHEN c.status = 'copied' THEN c.dest_url ELSE a.dest_url END AS dest_url,
       a.camera_id, a.duration_s
FROM media_assets a LEFT JOIN c ON a.id = c.id
"""


def run_metrics(status: DataFrame) -> DataFrame:
    """Totals of a copy run; no row when nothing was attempted."""
    totals = status.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("status") == "copied").alias("copied"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "bad_key").alias("bad_key"),
        F.coalesce(F.sum(F.when(F.col("status") == "copied", F.col("bytes"))), F.lit(0))
        .cast("bigint").alias("bytes"))
    return totals.where(F.col("attempted") > 0)


def copy_run_metrics(spark: SparkSession, tables: str, run_day: dt.date = RUN_DAY) -> DataFrame:
    """Attempted, copied, missing and bad-key assets and copied bytes of one run.

    The totals are computed once and the elapsed time is logged.
    """
    started = time.monotonic()
    rows = run_metrics(copy_status(spark, tables, run_day)).collect()
    log.info("copy run for %s: %s in %.1f s", run_day, rows[0].asDict() if rows else "nothing",
             time.monotonic() - started)
    return spark.createDataFrame(rows, "attempted bigint, copied bigint, missing bigint, "
                                       "bad_key bigint, bytes bigint")


COPY_RUN_METRICS_SQL = f"""
WITH c AS ({COPY_PENDING_ASSETS_SQL})
SELECT count(*) AS attempted, count(*) FILTER (WHERE status = 'copied') AS copied,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'bad_key') AS bad_key,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 'copied'), 0) AS BIGINT) AS bytes
FROM c HAVING count(*) > 0
"""


def asset_copy_backlog(spark: SparkSession, tables: str, marker: str = MARKER) -> DataFrame:
    """Per creation day: pending assets, those with unusable keys, those whose object exists."""
    pending = _assets(spark, tables).where(F.col("dest_url").isNull())
    keyed = pending.select("id", "created_date", key_from_marker(F.col("video_file"), marker)
                           .alias("src_key"))
    found = _listing(spark, tables).select(F.col("path").alias("src_key"),
                                           F.lit(True).alias("_exists"))
    joined = keyed.join(found, "src_key", "left")
    return joined.groupBy(T.utc_date(F.col("created_date")).alias("created_day")).agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("src_key").isNull()).alias("bad_key"),
        F.count_if(F.col("_exists").isNotNull()).alias("with_object"))


ASSET_COPY_BACKLOG_SQL = f"""
WITH {_KEYS_SQL}
SELECT CAST(timezone('UTC', k.created_date) AS DATE) AS created_day, count(*) AS pending,
       count(*) FILTER (WHERE k.src_key IS NULL) AS bad_key,
       count(*) FILTER (WHERE o.path IS NOT NULL) AS with_object
FROM keyed k LEFT JOIN object_listing o ON o.path = k.src_key
WHERE k.dest_url IS NULL GROUP BY 1
"""
