"""Incremental reads: remembering what earlier runs already processed.

State is kept as Parquet under a state folder, one sub-folder per job and
step, and is only committed after the run's sink has succeeded, so a failed
run commits nothing and is simply repeated.

Modes follow job bookmarks: ``enable`` reads only new input and commits;
``pause`` reads only new input but commits nothing; ``disable`` reads
everything and commits nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.files import path_exists

MODES = ("enable", "pause", "disable")
MARKS = "mark timestamp, folder string"


class ProcessedFiles:
    """The set of input files an earlier run of (job, step) has committed."""

    def __init__(self, spark: SparkSession, state_root: str, job: str, step: str,
                 mode: str = "enable"):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        self.spark = spark
        self.path = f"{state_root.rstrip('/')}/{job}/{step}/files"
        self.mode = mode

    def committed(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], "file_path string, run_id string")
            raise

    def new_files(self, files: DataFrame, column: str = "file_path") -> DataFrame:
        """Files not committed by an earlier run (all files when disabled)."""
        if self.mode == "disable":
            return files
        done = self.committed().select(F.col("file_path").alias(column))
        return files.join(done, column, "left_anti")

    def commit(self, files: DataFrame, column: str = "file_path", run_id: str | None = None) -> None:
        """Record files as processed; call only after the sink succeeded."""
        if self.mode != "enable":
            return
        run_id = run_id or uuid.uuid4().hex
        files.select(F.col(column).alias("file_path"), F.lit(run_id).alias("run_id")) \
            .write.mode("append").parquet(self.path)


class HighWaterMark:
    """The largest change time committed by an earlier run of (job, step), and where runs wrote.

    A commit names the folder of its run.  Only named folders are read, so what a run
    wrote before it stopped does not count and is written again by the next one.
    """

    def __init__(self, spark: SparkSession, state_root: str, job: str, step: str,
                 mode: str = "enable"):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        self.spark = spark
        self.path = f"{state_root.rstrip('/')}/{job}/{step}/mark"
        self.mode = mode

    def read(self) -> dt.datetime | None:
        if self.mode == "disable":
            return None
        try:
            row = self.spark.read.schema(MARKS).parquet(self.path).agg(F.max("mark")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row[0] if row else None

    def folders(self) -> list[str]:
        """Folders that committed runs wrote."""
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.schema(MARKS).parquet(self.path).where("folder IS NOT NULL").collect()
        return sorted(row["folder"] for row in rows)

    def commit(self, mark: dt.datetime | None, folder: str | None = None) -> None:
        if self.mode != "enable" or mark is None:
            return
        self.spark.createDataFrame([(mark, folder)], MARKS).coalesce(1).write.mode("append").parquet(self.path)
