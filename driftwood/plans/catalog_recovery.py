"""Undo one writer's catalog changes, in a way that can itself be undone.

The undo is planned as typed bundles: tables to put back, tables to delete, partitions to
delete.  Before any of them is applied, what each will overwrite or remove is written
beside it.  Bundles are then applied in order; replaying what was saved, last bundle
first, brings the catalog back as it was.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.plans.catalog_history import AS_OF_MS, WRITER
from driftwood.session import cut_lineage, read_table, work_path
from driftwood.sources.load_log import LoadLog

# Types of bundles in the order in which they are applied.
PUT, DELETE, DROP = "tables", "table deletes", "partition deletes"
ENTRIES = "name string, version_id long, update_time long"


class Catalog(NamedTuple):
    """The version that every table stands at (``name``, ``version_id``, ``update_time``), and all partitions."""

    entries: DataFrame
    partitions: DataFrame


def latest(versions: DataFrame) -> DataFrame:
    """Each table's version with the highest update time; of equal ones the highest ``version_id``."""
    newest = F.max(F.struct("update_time", "version_id")).alias("newest")
    return versions.groupBy("name").agg(newest).select("name", "newest.version_id", "newest.update_time")


def plan_undo(catalog: Catalog, versions: DataFrame, writer: str, at_ms: int) -> dict[str, DataFrame]:
    """Bundles that put the tables ``writer`` ever wrote back to its last version up to ``at_ms``.

    Tables it only wrote later are deleted, and partitions that any of these tables got
    later are dropped.  ``versions`` has ``name``, ``version_id``, ``update_time`` and ``writer``.
    """
    mine = versions.where(F.col("writer") == writer)
    before = latest(mine.where(F.col("update_time") <= at_ms))
    names = mine.select("name").distinct()
    return {
        PUT: before,
        DELETE: catalog.entries.join(names, "name", "left_semi").join(before, "name", "left_anti"),
        DROP: catalog.partitions.where(F.col("creationTime") > at_ms).join(
            names, F.col("tableName") == F.col("name"), "left_semi"),
    }


def replaced(catalog: Catalog, kind: str, rows: DataFrame) -> DataFrame:
    """What of the catalog is gone once a bundle was applied; repeated partitions as often as they occur."""
    if kind == PUT:
        return catalog.entries.join(rows.select("name"), "name", "left_semi")
    return rows


def apply(catalog: Catalog, kind: str, rows: DataFrame) -> Catalog:
    """The catalog after one bundle."""
    entries, partitions = catalog
    if kind == DROP:
        gone = rows.select(F.struct(*partitions.columns).alias("gone")).distinct()
        return Catalog(entries, partitions.join(gone, F.struct(*map(F.col, partitions.columns)).eqNullSafe(F.col("gone")), "left_anti"))
    left = entries.join(rows.select("name"), "name", "left_anti")
    return Catalog(left.unionByName(rows) if kind == PUT else left, partitions)


def put_back(catalog: Catalog, kind: str, saved: DataFrame) -> Catalog:
    """The catalog before a bundle, from the one after it and what the bundle :func:`replaced`."""
    if kind == DROP:
        return Catalog(catalog.entries, catalog.partitions.unionByName(saved))
    return apply(catalog, PUT, saved)


class UndoLog:
    """Bundles and what they replaced, written under ``root`` before the catalog changes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.log, self.name = spark, LoadLog(spark, root), f"undo-{uuid.uuid4().hex[:12]}"

    def save(self, catalog: Catalog, bundles: dict[str, DataFrame]) -> None:
        """Write all bundles and their backups; they count together or not at all."""
        saved = {f"{kind} backup".replace(" ", "-"): replaced(catalog, kind, rows) for kind, rows in bundles.items()}
        self.log.write(self.name, {kind.replace(" ", "-"): rows for kind, rows in bundles.items()} | saved)

    def _read(self, catalog: Catalog, kind: str, suffix: str = "") -> DataFrame:
        schema = catalog.partitions.schema.simpleString()[7:-1].replace(":", " ") if kind == DROP else ENTRIES
        return self.log.read((kind + suffix).replace(" ", "-"), schema)

    def redo(self, catalog: Catalog) -> Catalog:
        """Apply the written bundles in order, skipping empty ones."""
        for kind in (PUT, DELETE, DROP):
            rows = self._read(catalog, kind)
            if not rows.isEmpty():
                catalog = apply(catalog, kind, rows)
        return catalog

    def undo(self, catalog: Catalog) -> Catalog:
        """Bring back what the bundles replaced, the last one first."""
        for kind in (DROP, DELETE, PUT):
            saved = self._read(catalog, kind, " backup")
            if not saved.isEmpty():
                catalog = put_back(catalog, kind, saved)
        return catalog


def read_catalog(spark: SparkSession, tables: str) -> tuple[Catalog, DataFrame]:
    """The catalog as it stands, and all versions of its tables."""
    versions = read_table(spark, tables, "catalog_versions").select(
        F.col("table.name").alias("name"), "version_id", F.col("table.updateTime").alias("update_time"),
        F.col("table.parameters.UPDATED_BY_CRAWLER").alias("writer"))
    return Catalog(latest(versions), read_table(spark, tables, "catalog_partitions")), versions


def recover_catalog(spark: SparkSession, tables: str, writer: str = WRITER, at_ms: int = AS_OF_MS) -> DataFrame:
    """Every table left in the catalog after undoing ``writer``'s changes since ``at_ms``.

    ``restored`` tells that a table stands at another version than before; ``partitions``
    counts those it still has.
    """
    catalog, versions = read_catalog(spark, tables)
    log = UndoLog(spark, work_path(spark, "catalog-undo"))
    log.save(catalog, plan_undo(catalog, versions, writer, at_ms))
    after = log.redo(catalog)
    counts = after.partitions.groupBy(F.col("tableName").alias("name")).agg(F.count("*").alias("partitions"))
    before = catalog.entries.select("name", F.col("version_id").alias("was"))
    return cut_lineage(after.entries.join(before, "name", "left").join(counts, "name", "left").select(
        "name", "version_id", "update_time", (~F.col("version_id").eqNullSafe(F.col("was"))).alias("restored"),
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions")), spark, "recovered-catalog")


RECOVER_CATALOG_SQL = f"""
WITH v AS (SELECT "table".name AS name, version_id, "table".updateTime AS update_time,
                  "table".parameters.UPDATED_BY_CRAWLER AS writer FROM catalog_versions),
stands AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY name ORDER BY update_time DESC, version_id DESC) = 1),
mine AS (SELECT DISTINCT name FROM v WHERE writer = '{WRITER}'),
back AS (SELECT * FROM v WHERE writer = '{WRITER}' AND update_time <= {AS_OF_MS}
         QUALIFY row_number() OVER (PARTITION BY name ORDER BY update_time DESC, version_id DESC) = 1),
after AS (SELECT * FROM back UNION ALL SELECT * FROM stands WHERE name NOT IN (SELECT name FROM mine))
SELECT a.name, a.version_id, a.update_time, a.version_id <> s.version_id AS restored,
       (SELECT count(*) FROM catalog_partitions p WHERE p.tableName = a.name
        AND NOT (p.creationTime > {AS_OF_MS} AND p.tableName IN (SELECT name FROM mine))) AS partitions
FROM after a JOIN stands s USING (name)
"""
