"""Jobs over a table catalog's version history and its partitions.

``catalog_versions`` holds one row per saved version of a table (a ``table``
struct with name, update time in epoch milliseconds, columns and the writer
in ``parameters.UPDATED_BY_CRAWLER``); ``catalog_partitions`` lists each
table's partitions.  The jobs answer "what did the catalog look like at time
t", undo one writer's changes, back a writer's tables up as typed bundles and
replay them.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, plus keyword parameters with the defaults below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from driftwood.operators import fields, nested, relational
from driftwood.operators.neighbours import with_neighbour
from driftwood.session import read_table, work_path

# Default parameters of the registered jobs.
WRITER = "crawl-landing-hourly"
AS_OF_MS = 1735689600000  # 2025-01-01T00:00:00Z in epoch milliseconds
DATABASE = "warehouse"


def _versions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_versions")


def _partitions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_partitions")


def _flat_versions(versions: DataFrame) -> DataFrame:
    return versions.select(
        "version_id",
        F.col("table.name").alias("name"),
        F.col("table.updateTime").alias("update_time"),
        F.col("table.parameters.UPDATED_BY_CRAWLER").alias("writer"),
    )


def version_as_of(versions: DataFrame, at_ms: int) -> DataFrame:
    """Per table name, every version at the latest update time not after ``at_ms``."""
    flat = _flat_versions(versions).where(F.col("update_time") <= at_ms)
    return relational.rows_at_max(flat, ["name"], "update_time")


def catalog_version_as_of(spark: SparkSession, tables: str, at_ms: int = AS_OF_MS) -> DataFrame:
    """The version of every catalog table that was current at ``at_ms``; ties all kept."""
    return version_as_of(_versions(spark, tables), at_ms).select(
        "version_id", "name", "update_time")


CATALOG_VERSION_AS_OF_SQL = f"""
WITH v AS (
  SELECT version_id, "table".name AS name, "table".updateTime AS update_time
  FROM catalog_versions WHERE "table".updateTime <= {AS_OF_MS})
SELECT version_id, name, update_time FROM v
WHERE update_time = (SELECT max(update_time) FROM v AS w WHERE w.name = v.name)
"""


def latest_update_per_table(spark: SparkSession, tables: str) -> DataFrame:
    """Latest update time, version count and distinct writers per table name."""
    flat = _flat_versions(_versions(spark, tables))
    return flat.groupBy("name").agg(
        F.max("update_time").alias("last_update"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("writer").alias("writers"),
    )


LATEST_UPDATE_PER_TABLE_SQL = """
SELECT "table".name AS name, max("table".updateTime) AS last_update,
       count(*) AS versions,
       count(DISTINCT "table".parameters.UPDATED_BY_CRAWLER) AS writers
FROM catalog_versions GROUP BY 1
"""


def writer_table_names(versions: DataFrame, writer: str) -> DataFrame:
    """Distinct names of tables having at least one version by ``writer``."""
    return (_flat_versions(versions).where(F.col("writer") == writer)
            .select("name").distinct())


def partitions_of_writer_tables(spark: SparkSession, tables: str, writer: str = WRITER) -> DataFrame:
    """Catalog partitions whose table was written by ``writer``, once per input row."""
    names = writer_table_names(_versions(spark, tables), writer)
    parts = _partitions(spark, tables)
    return relational.semi_join(parts, names, ["tableName"], ["name"])


PARTITIONS_OF_WRITER_TABLES_SQL = f"""
SELECT tableName, "values", creationTime, location FROM catalog_partitions p
WHERE EXISTS (SELECT 1 FROM catalog_versions v
              WHERE v."table".name = p.tableName
                AND v."table".parameters.UPDATED_BY_CRAWLER = '{WRITER}')
"""


def nest_partitions_by_table(spark: SparkSession, tables: str, database: str = DATABASE) -> DataFrame:
    """Partition rows packed into one ordered array per table, tagged for backup."""
    parts = _partitions(spark, tables)
    return nested.nest_rows(
        parts, group_by="tableName", item_columns=["values", "creationTime", "location"],
        order_by=["creationTime", "location", "values"], database=database,
        entity_type="partition").withColumnRenamed("tableName", "table").select(
        "table", "items", "n_items", "database", "type")


NEST_PARTITIONS_BY_TABLE_SQL = f"""
SELECT tableName AS "table",
       list({{'values': "values", 'creationTime': creationTime, 'location': location}}
            ORDER BY creationTime, location, "values") AS items,
       count(*) AS n_items, '{DATABASE}' AS database, 'partition' AS type
FROM catalog_partitions GROUP BY tableName
"""


def current_versions(versions: DataFrame) -> DataFrame:
    """Each table name's current version: highest update time, then highest version_id."""
    ranked = versions.select(
        F.col("table.name").alias("name"), "version_id", "table",
        F.struct(F.col("table.updateTime"), F.col("version_id")).alias("_order"))
    picked = ranked.groupBy("name").agg(
        F.max_by(F.struct("version_id", "table"), "_order").alias("_v"))
    return picked.select("name", F.col("_v.version_id").alias("version_id"),
                         F.col("_v.table").alias("table"))


BUNDLE_ITEM_LIMIT = 100_000


def backup_bundles(versions: DataFrame, partitions: DataFrame, writer: str,
                   database: str) -> tuple[DataFrame, DataFrame]:
    """The writer's current tables and their partitions, one item per row.

    Returns (table items, partition items) with columns type, table, item and
    a sort key.  Table items are whole version entities; partition items are
    whole partition rows.
    """
    current = current_versions(versions).where(
        F.col("table.parameters.UPDATED_BY_CRAWLER") == writer)
    names = current.select("name")
    table_items = current.select(
        F.lit("table").alias("type"), F.lit("empty").alias("table"),
        F.struct("version_id", "table").alias("item"), F.col("name").alias("_key"))
    parts = relational.semi_join(partitions, names, ["tableName"], ["name"])
    part_items = parts.select(
        F.lit("partition").alias("type"), F.col("tableName").alias("table"),
        F.struct("tableName", "values", "creationTime", "location").alias("item"),
        F.try_element_at("values", F.lit(1)).alias("_key"))
    return table_items, part_items


def _bundle(items: DataFrame, database: str) -> DataFrame:
    """Pack items into bundles per (type, table).

    Items of one bundle are spread over buckets of at most about
    ``BUNDLE_ITEM_LIMIT`` items, so no single row grows without bound.
    """
    counted = items.withColumn(
        "bucket", (F.xxhash64("item") % F.lit(1 << 30)).cast("bigint"))
    per_bundle = counted.groupBy("type", "table").agg(F.count(F.lit(1)).alias("_n"))
    bucketed = counted.join(per_bundle, ["type", "table"]).withColumn(
        "bucket", F.pmod(F.col("bucket"), F.greatest(
            F.lit(1), F.ceil(F.col("_n") / F.lit(BUNDLE_ITEM_LIMIT)))).cast("int"))
    return bucketed.groupBy("type", "table", "bucket").agg(
        F.collect_list("item").alias("items"),
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_list("_key")).alias("item_keys"),
    ).withColumn("database", F.lit(database))


def write_backup(spark: SparkSession, versions: DataFrame, partitions: DataFrame,
                 writer: str, database: str, location: str | None = None) -> tuple[str, DataFrame]:
    """Write the writer's bundles as JSON files; returns (location, bundles read back).

    The table bundle is always written, also when the writer has no tables;
    a partition bundle exists per table with partitions.
    """
    table_items, part_items = backup_bundles(versions, partitions, writer, database)
    location = location or work_path(spark, "catalog-backup")
    tables_bundle = _bundle(table_items, database)
    empty_table_bundle = spark.range(1).select(
        F.lit("table").alias("type"), F.lit("empty").alias("table"),
        F.lit(0).alias("bucket"),
        F.array().cast(ArrayType(table_items.schema["item"].dataType)).alias("items"),
        F.lit(0).cast("bigint").alias("n_items"),
        F.array().cast("array<string>").alias("item_keys"),
        F.lit(database).alias("database"))
    # The empty table bundle only stands in when no table item exists.
    tables_bundle = tables_bundle.unionByName(
        empty_table_bundle.join(tables_bundle.select("type").limit(1), "type", "left_anti"))
    tables_bundle.write.mode("errorifexists").json(f"{location}/table")
    _bundle(part_items, database).write.mode("errorifexists").json(f"{location}/partition")
    return location, read_backup(spark, location, versions.schema["table"].dataType)


def bundle_schema(table_type) -> tuple[StructType, StructType]:
    """Declared schemas of table bundles and partition bundles."""
    common = [StructField("type", StringType()), StructField("table", StringType()),
              StructField("bucket", LongType()), StructField("n_items", LongType()),
              StructField("item_keys", ArrayType(StringType())),
              StructField("database", StringType())]
    table_item = StructType([StructField("version_id", LongType()),
                             StructField("table", table_type)])
    part_item = StructType([StructField("tableName", StringType()),
                            StructField("values", ArrayType(StringType())),
                            StructField("creationTime", LongType()),
                            StructField("location", StringType())])
    return (StructType(common + [StructField("items", ArrayType(table_item))]),
            StructType(common + [StructField("items", ArrayType(part_item))]))


def read_backup(spark: SparkSession, location: str, table_type) -> tuple[DataFrame, DataFrame]:
    """Read the table and partition bundles of a backup with declared schemas."""
    table_schema, part_schema = bundle_schema(table_type)
    return (spark.read.schema(table_schema).json(f"{location}/table"),
            spark.read.schema(part_schema).json(f"{location}/partition"))


def catalog_backup(spark: SparkSession, tables: str, writer: str = WRITER,
                   database: str = DATABASE) -> DataFrame:
    """Back up one writer's current tables and their partitions; summary per bundle."""
    _, (table_bundles, part_bundles) = write_backup(
        spark, _versions(spark, tables), _partitions(spark, tables), writer, database)
    bundles = table_bundles.drop("items").unionByName(part_bundles.drop("items"))
    return bundles.groupBy("type", "table").agg(
        F.first("database").alias("database"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.array_sort(F.flatten(F.collect_list("item_keys"))).alias("item_keys"),
    ).select("type", "table", "database", "n_items", "item_keys")


_CURRENT_SQL = """
current AS (
  SELECT "table".name AS name, version_id, "table".updateTime AS update_time,
         "table".parameters.UPDATED_BY_CRAWLER AS writer
  FROM (SELECT *, row_number() OVER (PARTITION BY "table".name
                  ORDER BY "table".updateTime DESC, version_id DESC) AS rn
        FROM catalog_versions) WHERE rn = 1),
mine AS (SELECT * FROM current WHERE writer = '{writer}')"""

CATALOG_BACKUP_SQL = f"""
WITH {_CURRENT_SQL.format(writer=WRITER)}
SELECT 'table' AS type, 'empty' AS "table", '{DATABASE}' AS database,
       count(*) AS n_items, coalesce(list(name ORDER BY name), []) AS item_keys FROM mine
UNION ALL
SELECT 'partition', p.tableName, '{DATABASE}', count(*), list(p."values"[1] ORDER BY p."values"[1])
FROM catalog_partitions p JOIN mine m ON p.tableName = m.name GROUP BY p.tableName
"""


def unpack_by_type(bundles: DataFrame, entity_type: str, item_schema: StructType) -> DataFrame:
    """One flat frame of the items of every bundle of ``entity_type``.

    A type with no bundle gives an empty frame with the item columns.
    """
    return nested.unpack_by_type(bundles, entity_type, item_schema)


def unpack_backup_by_type(spark: SparkSession, tables: str, writer: str = WRITER,
                          database: str = DATABASE) -> DataFrame:
    """Write the writer's backup, read it back and unpack the partition items."""
    versions = _versions(spark, tables)
    _, (table_bundles, part_bundles) = write_backup(
        spark, versions, _partitions(spark, tables), writer, database)
    item_schema = part_bundles.schema["items"].dataType.elementType
    return unpack_by_type(part_bundles, "partition", item_schema)


UNPACK_BACKUP_BY_TYPE_SQL = f"""
WITH {_CURRENT_SQL.format(writer=WRITER)}
SELECT p.tableName, p."values", p.creationTime, p.location
FROM catalog_partitions p JOIN mine m ON p.tableName = m.name
"""


def restore_rows(table_bundles: DataFrame, part_bundles: DataFrame) -> DataFrame:
    """The entities a replay writes, in replay order: tables, then partitions.

    Deletes are the anti joins of the current catalog against these rows;
    empty bundle types add nothing.
    """
    tables_rows = table_bundles.select(F.explode("items").alias("i")).select(
        F.lit("table").alias("type"), F.col("i.table.name").alias("table_name"),
        F.lit(None).cast("array<string>").alias("values"),
        F.col("i.table.updateTime").alias("update_time"),
        F.lit(None).cast("bigint").alias("creation_time"), F.lit(1).alias("_step"))
    part_rows = part_bundles.select(F.explode("items").alias("i")).select(
        F.lit("partition").alias("type"), F.col("i.tableName").alias("table_name"),
        F.col("i.values").alias("values"), F.lit(None).cast("bigint").alias("update_time"),
        F.col("i.creationTime").alias("creation_time"), F.lit(3).alias("_step"))
    return tables_rows.unionByName(part_rows)


def catalog_restore(spark: SparkSession, tables: str, writer: str = WRITER,
                    database: str = DATABASE) -> DataFrame:
    """Back up one writer, read the JSON bundles back and list what a replay writes."""
    _, (table_bundles, part_bundles) = write_backup(
        spark, _versions(spark, tables), _partitions(spark, tables), writer, database)
    return restore_rows(table_bundles, part_bundles).drop("_step")


CATALOG_RESTORE_SQL = f"""
WITH {_CURRENT_SQL.format(writer=WRITER)}
SELECT 'table' AS type, name AS table_name, NULL::VARCHAR[] AS "values",
       update_time, NULL::BIGINT AS creation_time FROM mine
UNION ALL
SELECT 'partition', p.tableName, p."values", NULL, p.creationTime
FROM catalog_partitions p JOIN mine m ON p.tableName = m.name
"""


def rollback_plan(versions: DataFrame, partitions: DataFrame, writer: str, at_ms: int) -> DataFrame:
    """What undoing ``writer``'s changes after ``at_ms`` takes.

    ``restore_table``: the writer's latest versions at or before ``at_ms``
    (ties kept); ``delete_table``: names the writer only wrote after it;
    ``delete_partition``: partitions of the writer's tables created after it.
    """
    mine = _flat_versions(versions).where(F.col("writer") == writer)
    before = mine.where(F.col("update_time") <= at_ms)
    restore = relational.rows_at_max(before, ["name"], "update_time").select(
        F.lit("restore_table").alias("action"), "name", "version_id",
        F.lit(None).cast("array<string>").alias("values"),
        F.lit(None).cast("bigint").alias("creation_time"))
    names = mine.select("name").distinct()
    deleted = relational.anti_join(names, before.select("name"), ["name"]).select(
        F.lit("delete_table").alias("action"), "name",
        F.lit(None).cast("bigint").alias("version_id"),
        F.lit(None).cast("array<string>").alias("values"),
        F.lit(None).cast("bigint").alias("creation_time"))
    parts = relational.semi_join(partitions.where(F.col("creationTime") > at_ms), names,
                                 ["tableName"], ["name"]).select(
        F.lit("delete_partition").alias("action"), F.col("tableName").alias("name"),
        F.lit(None).cast("bigint").alias("version_id"), F.col("values"),
        F.col("creationTime").alias("creation_time"))
    return restore.unionByName(deleted).unionByName(parts)


def catalog_rollback(spark: SparkSession, tables: str, writer: str = WRITER,
                     at_ms: int = AS_OF_MS) -> DataFrame:
    """Tables to restore, tables to delete and partitions to delete for one writer."""
    return rollback_plan(_versions(spark, tables), _partitions(spark, tables), writer, at_ms)


CATALOG_ROLLBACK_SQL = f"""
WITH mine AS (
  SELECT version_id, "table".name AS name, "table".updateTime AS update_time
  FROM catalog_versions WHERE "table".parameters.UPDATED_BY_CRAWLER = '{WRITER}'),
before AS (SELECT * FROM mine WHERE update_time <= {AS_OF_MS})
SELECT 'restore_table' AS action, name, version_id, NULL::VARCHAR[] AS "values",
       NULL::BIGINT AS creation_time
FROM before b WHERE update_time = (SELECT max(update_time) FROM before c WHERE c.name = b.name)
UNION ALL
SELECT DISTINCT 'delete_table', name, NULL, NULL, NULL FROM mine
WHERE name NOT IN (SELECT name FROM before)
UNION ALL
SELECT 'delete_partition', tableName, NULL, "values", creationTime FROM catalog_partitions
WHERE creationTime > {AS_OF_MS} AND tableName IN (SELECT name FROM mine)
"""


def schema_drift(versions: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between consecutive versions of each table.

    Versions are ordered by update time, then version_id.  The previous
    version's columns travel with each version (tables with very many versions
    are spread over several tasks), then both column lists are exploded and
    compared with a full outer join on (version, column name).
    """
    flat = versions.select(
        "version_id", F.col("table.name").alias("name"),
        F.col("table.updateTime").alias("update_time"),
        F.coalesce(F.col("table.columns"), F.array()).alias("cols"),
    )
    paired = with_neighbour(flat, "name", ["update_time", "version_id"], {"prev_cols": "cols"}, previous=True) \
        .where(F.col("prev_cols").isNotNull())
    keys = ["name", "version_id", "update_time"]
    new = paired.select(*keys, F.explode("cols").alias("c")).select(
        *keys, F.col("c.name").alias("column_name"), F.col("c.type").alias("new_type"))
    old = paired.select(*keys, F.explode("prev_cols").alias("c")).select(
        *keys, F.col("c.name").alias("column_name"), F.col("c.type").alias("old_type"))
    both = new.join(old, keys + ["column_name"], "full_outer")
    change = (F.when(F.col("old_type").isNull() & F.col("new_type").isNotNull(), "added")
              .when(F.col("new_type").isNull() & F.col("old_type").isNotNull(), "dropped")
              .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "name", "version_id", "update_time", "column_name", "change", "old_type", "new_type")


def schema_drift_between_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Column changes between consecutive versions of every catalog table."""
    return schema_drift(_versions(spark, tables))


SCHEMA_DRIFT_BETWEEN_VERSIONS_SQL = """
WITH v AS (
  SELECT version_id, "table".name AS name, "table".updateTime AS update_time,
         coalesce("table".columns, []) AS cols,
         lag(coalesce("table".columns, [])) OVER (PARTITION BY "table".name
             ORDER BY "table".updateTime, version_id) AS prev_cols
  FROM catalog_versions),
p AS (SELECT * FROM v WHERE prev_cols IS NOT NULL),
n AS (SELECT name, version_id, update_time, u.c.name AS column_name, u.c.type AS new_type
      FROM p, (SELECT unnest(p.cols) AS c) u),
o AS (SELECT name, version_id, update_time, u.c.name AS column_name, u.c.type AS old_type
      FROM p, (SELECT unnest(p.prev_cols) AS c) u),
j AS (SELECT coalesce(n.name, o.name) AS name, coalesce(n.version_id, o.version_id) AS version_id,
             coalesce(n.update_time, o.update_time) AS update_time,
             coalesce(n.column_name, o.column_name) AS column_name, o.old_type, n.new_type
      FROM n FULL OUTER JOIN o ON n.version_id = o.version_id AND n.column_name = o.column_name)
SELECT name, version_id, update_time, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change, old_type, new_type
FROM j WHERE old_type IS NULL OR new_type IS NULL OR old_type <> new_type
"""


SELECTED_PATHS = ["version_id", "table.name", "table.updateTime", "table.columns.name",
                  "table.parameters.UPDATED_BY_CRAWLER"]


def select_nested_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog versions reduced to a few nested paths, arrays of structs included."""
    return fields.select_fields(_versions(spark, tables), SELECTED_PATHS)


SELECT_NESTED_FIELDS_SQL = """
SELECT version_id,
       CASE WHEN "table" IS NULL THEN NULL ELSE {
         'name': "table".name, 'updateTime': "table".updateTime,
         'columns': list_transform("table".columns, lambda x: CASE WHEN x IS NULL THEN NULL
                                   ELSE {'name': x.name} END),
         'parameters': CASE WHEN "table".parameters IS NULL THEN NULL
                       ELSE {'UPDATED_BY_CRAWLER': "table".parameters.UPDATED_BY_CRAWLER} END}
       END AS "table"
FROM catalog_versions
"""


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The first frame of splitting catalog versions by (version_id, name, update time)."""
    first, _ = fields.split_fields(_versions(spark, tables),
                                   ["version_id", "table.name", "table.updateTime"])
    return first


SPLIT_FIELDS_SQL = """
SELECT version_id, CASE WHEN "table" IS NULL THEN NULL ELSE
       {'name': "table".name, 'updateTime': "table".updateTime} END AS "table"
FROM catalog_versions
"""


def explode_with_index(spark: SparkSession, tables: str) -> DataFrame:
    """One row per column entry of every version, with its position."""
    from driftwood.functions.arrays import explode_with_index as explode

    versions = _versions(spark, tables)
    return versions.select("version_id", *explode(F.col("table.columns")))


EXPLODE_WITH_INDEX_SQL = """
SELECT version_id, CAST(generate_subscripts("table".columns, 1) - 1 AS INTEGER) AS index,
       unnest("table".columns) AS val
FROM catalog_versions
"""


def replace_array_element(spark: SparkSession, tables: str, position: int = 1,
                          replacement: str = "redacted") -> DataFrame:
    """Catalog partitions with the element at ``position`` of ``values`` replaced."""
    from driftwood.functions.arrays import replace_array_element as replace

    parts = _partitions(spark, tables)
    return parts.withColumn("values", replace(F.col("values"), F.lit(replacement), position))


REPLACE_ARRAY_ELEMENT_SQL = """
SELECT tableName,
       CASE WHEN len("values") >= 2
            THEN list_transform("values", lambda x, i: CASE WHEN i = 2 THEN 'redacted' ELSE x END)
            ELSE "values" END AS "values",
       creationTime, location
FROM catalog_partitions
"""


def apply_rollback(versions: DataFrame, partitions: DataFrame, writer: str,
                   at_ms: int) -> tuple[DataFrame, DataFrame]:
    """The catalog tables after undoing ``writer``'s changes made after ``at_ms``.

    The writer's later versions go (so each restored name's newest version is
    the one current at ``at_ms``), names it only wrote later go entirely, and
    partitions of its tables created later go.  Other writers' rows stay.
    """
    flat = _flat_versions(versions)
    plan = rollback_plan(versions, partitions, writer, at_ms)
    later = flat.where((F.col("writer") == writer) & (F.col("update_time") > at_ms)).select("version_id")
    deleted = plan.where(F.col("action") == "delete_table").select("name")
    kept = relational.anti_join(versions, later, ["version_id"])
    kept = kept.join(deleted, kept["table.name"] == deleted["name"], "left_anti")
    dropped = plan.where(F.col("action") == "delete_partition").select(
        F.col("name").alias("tableName"), "values", F.col("creation_time").alias("creationTime"))
    parts = partitions.join(dropped, ["tableName", "values", "creationTime"], "left_anti")
    return kept, parts


def apply_restore(versions: DataFrame, partitions: DataFrame, table_bundles: DataFrame,
                  part_bundles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay a backup onto catalog tables: tables, table deletes, partitions,
    partition deletes, in that order.

    Backed-up versions are written back (replacing rows with the same
    version_id); partitions of restored tables are replaced by the backed-up
    ones, repeats included.  Empty bundles change nothing.
    """
    restored = table_bundles.select(F.explode("items").alias("i")).select(
        F.col("i.version_id").alias("version_id"), F.col("i.table").alias("table"))
    kept = relational.anti_join(versions, restored.select("version_id"), ["version_id"])
    versions_after = kept.unionByName(restored.select(*versions.columns))
    backed = part_bundles.select(F.explode("items").alias("i")).select("i.*")
    touched = backed.select("tableName").distinct()
    parts_after = relational.anti_join(partitions, touched, ["tableName"]).unionByName(
        backed.select(*partitions.columns))
    return versions_after, parts_after
