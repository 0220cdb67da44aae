"""Catalog tables: reading by name, writing into them and registering new ones.

Tables live in Spark's session catalog with their data at an explicit
location, so the catalog only holds metadata and the files stay on shared
storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unique_name(prefix: str) -> str:
    """A table name that does not clash with earlier runs."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_parquet(spark: SparkSession, name: str, path: str, database: str | None = None) -> str:
    """Register Parquet data at ``path`` as an external catalog table; returns its name.

    Nothing is copied; the table reads the files where they are.
    """
    table = unique_name(name)
    full = f"{database}.{table}" if database else table
    spark.catalog.createTable(full, path=path, source="parquet")
    return full


def read_table(spark: SparkSession, name: str, predicate: str | None = None,
               database: str | None = None) -> DataFrame:
    """A catalog table as a frame, with an optional SQL predicate.

    The predicate is applied directly on the scan, so Parquet filters and
    partition pruning see it before any other step.
    """
    full = f"{database}.{name}" if database else name
    df = spark.read.table(quote_name(full))
    return df.where(F.expr(predicate)) if predicate else df


def set_location(spark: SparkSession, table: str, location: str) -> None:
    """Point a table at a new data folder (used after writing a new snapshot)."""
    spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def write_and_register(spark: SparkSession, df: DataFrame, name: str, location: str,
                       partition_by: list[str] | None = None) -> None:
    """Append ``df`` to catalog table ``name``, creating it at ``location`` first.

    Columns the table lacks are added to it (``ALTER TABLE ... ADD COLUMNS``)
    before the append; rows are written by column name, and columns the
    frame lacks are written as null.
    """
    if not spark.catalog.tableExists(name):
        writer = df.write.format("parquet").option("path", location)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        return
    table_schema = spark.read.table(quote_name(name)).schema
    existing = {f.name.lower() for f in table_schema.fields}
    new_fields = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new_fields:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    table_schema = spark.read.table(quote_name(name)).schema
    present = {c.lower(): c for c in df.columns}
    aligned = df.select(*[
        (F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present
         else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table_schema.fields])
    aligned.write.insertInto(quote_name(name))


def _partition_spec(values: dict) -> str:
    inner = ", ".join(f"`{k}` = '{str(v).replace(chr(39), chr(39) * 2)}'" for k, v in values.items())
    return f"PARTITION ({inner})"


def drop_partitions(spark: SparkSession, table: str, partitions: DataFrame, chunk: int = 500) -> int:
    """Drop the listed partitions (one column per partition key) from a table's catalog entry.

    Partition specs are catalog metadata, so they are read to the driver and
    dropped in statements of ``chunk`` partitions each.  Returns the number
    of partitions named.
    """
    specs = [_partition_spec(r.asDict()) for r in partitions.distinct().toLocalIterator()]
    for i in range(0, len(specs), chunk):
        spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {', '.join(specs[i:i + chunk])}")
    return len(specs)


def set_partition_location(spark: SparkSession, table: str, values: dict, location: str) -> None:
    """Point one partition of a table at a new folder."""
    spark.sql(f"ALTER TABLE {quote_name(table)} {_partition_spec(values)} SET LOCATION '{location}'")
