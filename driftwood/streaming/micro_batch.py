"""Micro-batch streaming: a callback per non-empty batch, restarted on failure.

A stream is read with Structured Streaming and every micro-batch is handed
to a Python function ``fn(batch_df, batch_id)`` (``foreachBatch``).  Progress
lives in the checkpoint folder, so after a failure the stream restarts from
the last committed batch and re-runs the failed one; the sink must be
idempotent per batch id (see :func:`write_batch`).
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from driftwood.sources.load_log import LoadLog

log = logging.getLogger(__name__)

# Waits between restarts: 1 s, 2 s, then 5 s for every later attempt.
RETRY_WAITS = (1, 2, 5)
DEFAULT_RETRIES = 3
MAX_RETRIES = 100
BATCH_BYTES = 8 << 30
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, fmt: str, schema, options: dict | None = None) -> DataFrame:
    """A streaming frame over files of one format under ``path``.

    A backlog is worked off in batches of about ``BATCH_BYTES``; ``options`` may set
    another ``maxBytesPerTrigger``.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxBytesPerTrigger", str(BATCH_BYTES))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_stream_files(spark: SparkSession, path: str, fmt: str, schema,
                      options: dict | None = None) -> DataFrame:
    """A streaming frame over a table stored at ``path``: a folder of files,
    or a single file (then its folder is watched for that name only)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return read_stream(spark, path, fmt, schema, options)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return read_stream(spark, folder, fmt, schema, {**(options or {}), "pathGlobFilter": name})


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """A streaming frame over a catalog table's new data."""
    return spark.readStream.table(table)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger_interval: str | None = "10 seconds", persist: bool = True,
                   available_now: bool = False, state_partitions: int | None = None):
    """Start the stream, calling ``fn`` on each non-empty micro-batch.

    The batch is persisted (memory and disk) while ``fn`` runs, since most
    callbacks read it more than once, and released afterwards even when
    ``fn`` fails.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if persist:                               # before the first use, or the input is computed twice
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            if persist:
                batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    if state_partitions is None:
        return writer.start()
    # The number of state partitions and the state store are fixed in the
    # checkpoint when the query first starts; session settings are restored
    # right after.  RocksDB keeps large state on local disk, not in memory.
    spark = stream.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(state_partitions),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_with_retries(start: Callable[[], object], retries: int = DEFAULT_RETRIES,
                     sleep: Callable[[float], None] = time.sleep) -> int:
    """Run a stream to its end, restarting from its checkpoint after failures.

    ``start`` starts the query (same checkpoint every time).  Waits 1 s, 2 s,
    then 5 s between attempts; the count of failures resets after a run that
    made progress.  A clean stop returns instead of restarting.  Returns the
    number of attempts made; raises the last error when retries run out.
    """
    if not 0 <= retries <= MAX_RETRIES:
        raise ValueError(f"retries must be between 0 and {MAX_RETRIES}")
    attempts = 0
    failures = 0
    while True:
        attempts += 1
        query = start()
        try:
            query.awaitTermination()
            return attempts
        except Exception as exc:
            progressed = bool(getattr(query, "recentProgress", None)) and any(
                p.get("numInputRows", 0) for p in query.recentProgress)
            failures = 1 if progressed and failures else failures + 1
            if failures > retries:
                raise
            wait = RETRY_WAITS[min(failures - 1, len(RETRY_WAITS) - 1)]
            log.warning("stream attempt %d failed (%s); restarting in %s s", attempts, exc, wait)
            sleep(wait)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch's rows to the table under ``path`` exactly once.

    Every attempt writes a folder of its own, and a batch counts only once its folder is
    recorded, so neither a stop halfway nor a batch that runs again leaves a double row,
    also on stores that lay no marker beside finished files.
    """
    LoadLog(batch.sparkSession, path).write(f"batch-{batch_id}", {"rows": batch})


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the batches that :func:`write_batch` finished under ``path``."""
    return LoadLog(spark, path).read("rows", schema)
