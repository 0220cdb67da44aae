"""Tables that are written load by load, each load at most once.

A load writes a folder of its own under ``root`` and is then recorded by name.  Readers
use recorded folders only, so a load that stops halfway leaves no row behind, whatever
files it wrote, and a load that runs again under the same name adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.files import path_exists

LOADS = "load string, folder string"


class LoadLog:
    """Recorded loads of the tables under ``root``, one table for each name given to :meth:`write`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def loads(self) -> DataFrame:
        """``load`` and ``folder`` of every finished load."""
        path = f"{self.root}/loads"
        return self.spark.read.schema(LOADS).parquet(path) if path_exists(self.spark, path) else (
            self.spark.createDataFrame([], LOADS))

    def has(self, load: str) -> bool:
        return not self.loads().where(F.col("load") == load).isEmpty()

    def read(self, table: str, schema: str) -> DataFrame:
        """All rows that finished loads wrote to ``table``, in one scan."""
        folders = sorted(row["folder"] for row in self.loads().collect())
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}/{table}" for folder in folders])

    def write(self, load: str, tables: Mapping[str, DataFrame]) -> bool:
        """Write ``tables`` and record the load; False if ``load`` was recorded before.

        Every attempt has a new folder, so files of a stopped one are never read.
        """
        if self.has(load):
            return False
        folder = f"load-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{folder}/{name}")
        self.record(load, folder)
        return True

    def record(self, load: str, folder: str) -> None:
        """Make a written folder part of its tables; one small file, so it is there or not."""
        (self.spark.createDataFrame([(load, folder)], LOADS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/loads"))
