"""Bring the catalog's partitions in line with the files in the object store.

A partition is a table and a day; its files lie under the table's location in a folder
``dt=<day>/``.  Days found in the store but not in the catalog are registered.  Registered
days without files are logged, deleted from the catalog or marked as deprecated there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import cut_lineage, read_table, work_path

EXCLUDED_PREFIXES = ("warehouse/archive/",)
LOG, DELETE, DEPRECATE = "LOG", "DELETE_FROM_DATABASE", "DEPRECATE_IN_DATABASE"
MARKER = "dt="


def found_days(listing: DataFrame) -> DataFrame:
    """``location``, ``dt``, ``files`` and ``bytes`` of every day folder that holds data files.

    A path with several ``dt=`` parts counts for each, as any of them may belong to a table.
    Files are counted before tables are known, so a folder costs one row however full it is.
    """
    data = listing.where(~F.substring_index("path", "/", -1).rlike("^[_.]")).withColumn("parts", F.split("path", MARKER))
    cuts = data.where(F.size("parts") > 1).select(
        "parts", "size_bytes", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("cut"))
    rest = F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), MARKER)
    # Later parts follow a marker each, so joining them with it restores the text before the cut.
    folders = cuts.select(F.array_join(F.slice("parts", F.lit(1), F.col("cut")), MARKER).alias("location"),
                          rest.alias("rest"), "size_bytes").where(F.contains("rest", F.lit("/")))
    return folders.groupBy("location", F.substring_index("rest", "/", 1).alias("dt")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))


def compare_partitions(listing: DataFrame, versions: DataFrame, partitions: DataFrame,
                       excluded: tuple[str, ...] = EXCLUDED_PREFIXES) -> DataFrame:
    """One row per partition of a known table that is registered or found.

    ``status`` is ``added`` (only found), ``kept`` (both) or ``vanished`` (only registered).
    Folders under an ``excluded`` prefix, and partitions without a day or location, are left out.
    """
    tables = versions.groupBy(F.col("table.name").alias("table_name")).agg(
        F.max_by("table.location", F.struct("table.updateTime", "version_id")).alias("location"))
    tables = tables.where(F.col("table_name").isNotNull() & F.col("location").isNotNull())
    found = tables.join(found_days(listing), "location").select("table_name", "location", "dt", "files", "bytes")
    registered = partitions.select(F.col("tableName").alias("table_name"), F.try_element_at("values", F.lit(1)).alias("dt")) \
        .where(F.col("dt").isNotNull()).distinct().join(tables, "table_name")
    both = found.withColumn("found", F.lit(True)).join(
        registered.withColumn("registered", F.lit(True)), ["table_name", "location", "dt"], "full_outer")
    folder = F.concat("location", F.lit(MARKER), "dt", F.lit("/"))
    for prefix in excluded:
        both = both.where(~F.startswith(folder, F.lit(prefix)))
    status = F.when(F.col("registered").isNull(), "added").when(F.col("found").isNull(), "vanished").otherwise("kept")
    return both.select("table_name", "dt", status.alias("status"), F.coalesce("files", F.lit(0)).alias("files"),
                       F.coalesce("bytes", F.lit(0)).alias("bytes"), folder.alias("folder"))


def repaired_partitions(partitions: DataFrame, report: DataFrame, policy: str, now: dt.datetime,
                        excluded: tuple[str, ...] = EXCLUDED_PREFIXES) -> DataFrame:
    """The catalog's partitions after the repair, with a column ``deprecated``.

    Added days become partitions created ``now``.  Vanished ones stay as they are (``LOG``),
    go, or stay marked as deprecated, by ``policy``.  All other rows are unchanged, among them
    those that point into an ``excluded`` folder away from their table.
    """
    if policy not in (LOG, DELETE, DEPRECATE):
        raise ValueError(f"unknown policy {policy!r}")
    if "deprecated" not in partitions.columns:
        partitions = partitions.withColumn("deprecated", F.lit(False))
    vanished = report.where("status = 'vanished'").select(
        F.col("table_name").alias("_table"), F.col("dt").alias("_dt"), F.lit(True).alias("_vanished"))
    same = (F.col("tableName") == F.col("_table")) & (F.try_element_at("values", F.lit(1)) == F.col("_dt"))
    for prefix in excluded:
        same = same & ~F.coalesce(F.startswith("location", F.lit(prefix)), F.lit(False))
    kept = partitions
    if policy == DELETE:
        kept = partitions.join(vanished, same, "left_anti")
    elif policy == DEPRECATE:
        marked = partitions.join(vanished, same, "left")
        kept = marked.withColumn("deprecated", F.col("deprecated") | F.col("_vanished").isNotNull()).select(partitions.columns)
    added = report.where("status = 'added'").select(
        F.col("table_name").alias("tableName"), F.array("dt").alias("values"),
        F.lit(int(now.timestamp() * 1000)).cast("bigint").alias("creationTime"), F.col("folder").alias("location"),
        F.lit(False).alias("deprecated"))
    return kept.unionByName(added)


def repair_table_partitions(spark: SparkSession, tables: str, policy: str = LOG,
                            excluded: tuple[str, ...] = EXCLUDED_PREFIXES, target: str | None = None,
                            now: dt.datetime | None = None) -> DataFrame:
    """Compare catalog_partitions with object_listing and write the repaired partitions.

    They go to the new folder ``target``, by default one under the shared checkpoint folder.
    Returns what was found for each partition.
    """
    partitions = read_table(spark, tables, "catalog_partitions")
    report = cut_lineage(compare_partitions(read_table(spark, tables, "object_listing"),
                                            read_table(spark, tables, "catalog_versions"), partitions, excluded),
                         spark, "partition-report")
    repaired_partitions(partitions, report, policy, now or dt.datetime.now(dt.timezone.utc), excluded) \
        .write.parquet(target or work_path(spark, "repaired-partitions"))
    return report.drop("folder")


REPAIR_TABLE_PARTITIONS_SQL = """
WITH t AS (SELECT "table".name AS table_name,
                  arg_max("table".location, {'u': "table".updateTime, 'v': version_id}) AS location
           FROM catalog_versions GROUP BY 1),
f AS (SELECT t.table_name, split_part(substr(path, length(location) + 4), '/', 1) AS dt,
             count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
      FROM t JOIN object_listing o ON starts_with(o.path, t.location || 'dt=')
      WHERE contains(substr(path, length(location) + 4), '/') AND NOT regexp_matches(split_part(path, '/', -1), '^[_.]')
      GROUP BY ALL),
r AS (SELECT DISTINCT tableName AS table_name, "values"[1] AS dt FROM catalog_partitions
      WHERE "values"[1] IS NOT NULL AND tableName IN (SELECT table_name FROM t WHERE location IS NOT NULL))
SELECT table_name, dt, CASE WHEN r.dt IS NULL THEN 'added' WHEN f.files IS NULL THEN 'vanished' ELSE 'kept' END AS status,
       coalesce(files, 0) AS files, coalesce(bytes, 0) AS bytes
FROM f FULL JOIN r USING (table_name, dt) JOIN t USING (table_name)
WHERE NOT starts_with(location || 'dt=' || dt || '/', 'warehouse/archive/')
"""
