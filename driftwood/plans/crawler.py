"""Crawling landing folders into catalog tables.

A landing file's path names its table folder and partition:
``landing/<tenant>/src-<id>/dt=<day>/part-….json``.  The crawl groups files
by table folder, discovers each table's columns from the records (JSON
objects: top-level keys and every JSON type seen; delimited lines: the
source registry's column names) and its ``dt`` partitions, then compares the result
with the catalog's current tables under the same location and decides per
table what the schema-change policy says: create, update, leave unchanged,
or for tables whose folder vanished log, deprecate or delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import schema
from driftwood.plans import feed_common as C
from driftwood.plans.catalog_history import current_versions
from driftwood.session import read_table

UPDATE_BEHAVIORS = ("LOG", "UPDATE_IN_DATABASE")
DELETE_BEHAVIORS = ("LOG", "DELETE_FROM_DATABASE", "DEPRECATE_IN_DATABASE")
TARGET = "landing/"

# JSON kinds as catalog column types.
CATALOG_TYPES = {"long": "bigint", "double": "double", "string": "string",
                 "boolean": "boolean", "struct": "struct", "array": "array", "null": "null"}


def table_folders(lines: DataFrame, target: str = TARGET) -> DataFrame:
    """Per landing file: its table folder, table name and partition value."""
    parts = F.split(F.col("file_path"), "/")
    folder = F.concat_ws("/", F.slice(parts, 1, 3))
    return lines.where(F.col("file_path").startswith(target)).select(
        "source_id", "body", "file_path", folder.alias("location"),
        F.regexp_replace(F.concat_ws("_", F.slice(parts, 2, 2)), "[^A-Za-z0-9_]", "_")
        .alias("table_name"),
        F.regexp_extract(F.col("file_path"), r"/dt=([^/]+)/", 1).alias("dt"))


def discovered_columns(located: DataFrame, sources: DataFrame) -> DataFrame:
    """(table_name, column, type) of every table; multi-type JSON columns are choices.

    Delimited files have no types of their own: their columns are the text columns
    that the source registry lists for them.
    """
    recs = C.with_parsed_record(located).where(F.col("rec").isNotNull())
    mapping = F.create_map(*[F.lit(x) for kv in CATALOG_TYPES.items() for x in kv])
    typed = schema.top_level_kinds(recs, ["table_name"], "rec").select(
        "table_name", F.col("path").alias("column"), F.element_at(mapping, F.col("type")).alias("type"))
    types = F.array_remove("types", "null")
    json_columns = typed.groupBy("table_name", "column").agg(
        F.array_sort(F.collect_set("type")).alias("types")).select(
        "table_name", "column",
        F.when(F.size(types) == 0, F.lit("null")).when(F.size(types) == 1, F.element_at(types, 1))
        .otherwise(F.concat(F.lit("choice<"), F.array_join(types, ","), F.lit(">"))).alias("type"))
    separator = F.concat(F.lit("\\Q"), F.col("csv_separator"), F.lit("\\E"))
    listed = sources.where("csv_columns IS NOT NULL").select(
        "source_id", F.explode(F.split("csv_columns", separator)).alias("column"))
    delimited = (located.where(F.col("file_path").endswith(".csv")).select("table_name", "source_id").distinct()
                 .join(listed, "source_id").select("table_name", "column", F.lit("string").alias("type")).distinct())
    return json_columns.unionByName(delimited)


def crawl(lines: DataFrame, sources: DataFrame, versions: DataFrame, partitions: DataFrame, target: str = TARGET,
          update_behavior: str = "UPDATE_IN_DATABASE",
          delete_behavior: str = "DEPRECATE_IN_DATABASE") -> DataFrame:
    """One row per table under ``target``: action, columns, partitions and location.

    Only catalog tables whose location lies under ``target`` are compared, so a crawl
    never touches tables kept elsewhere.  A table is unchanged when its columns and
    its partitions are; ``new_partitions`` counts those the catalog lacks.
    """
    if update_behavior not in UPDATE_BEHAVIORS or delete_behavior not in DELETE_BEHAVIORS:
        raise ValueError("unknown schema change policy")
    located = table_folders(lines, target)
    schemas = discovered_columns(located, sources).groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("column", "type"))).alias("columns"))
    known = (partitions.select(F.col("tableName").alias("table_name"), F.get("values", 0).alias("dt")).distinct()
             .withColumn("known", F.lit(True)))
    found = (located.select("table_name", "location", "dt").distinct().join(known, ["table_name", "dt"], "left")
             .groupBy("table_name", "location")
             .agg(F.count("*").alias("partitions"), F.count_if(F.col("known").isNull()).alias("new_partitions")))
    current = current_versions(versions).select(
        F.col("name").alias("table_name"), F.col("table.location").alias("old_location"),
        F.array_sort(F.transform("table.columns", lambda c: F.struct(
            c.getField("name").alias("column"), c.getField("type").alias("type")))).alias("old_columns"))
    both = (found.join(schemas, "table_name", "left")
            .join(current.where(F.col("old_location").startswith(target)), "table_name", "full_outer"))
    update = "update" if update_behavior == "UPDATE_IN_DATABASE" else "log_change"
    vanished = {"LOG": "log_missing", "DELETE_FROM_DATABASE": "delete",
                "DEPRECATE_IN_DATABASE": "deprecate"}[delete_behavior]
    same = F.col("columns").eqNullSafe(F.col("old_columns")) & (F.col("new_partitions") == 0)
    action = (F.when(F.col("old_location").isNull(), "create").when(F.col("location").isNull(), vanished)
              .when(same, "unchanged").otherwise(update))
    return both.select(
        "table_name", action.alias("action"), F.coalesce("columns", "old_columns").alias("columns"),
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
        F.coalesce("new_partitions", F.lit(0)).cast("bigint").alias("new_partitions"),
        F.coalesce("location", "old_location").alias("location"))


def crawl_feed_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl the landing folders of the feed against the catalog's tables and partitions."""
    return crawl(C.lines(spark, tables, spread=True), C.sources(spark, tables),
                 read_table(spark, tables, "catalog_versions"), read_table(spark, tables, "catalog_partitions"))
