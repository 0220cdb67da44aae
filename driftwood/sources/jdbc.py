"""Database tables over JDBC: parallel reads, batched writes and one-statement upserts.

Reads split a query into key or time ranges so each task runs one query.
Writes go through Spark's batched JDBC writer.  An upsert computes the
changed rows in Spark, writes them to a staging table in one batched write
and applies them with a single ``MERGE`` statement, instead of one
statement per row.  Connection details (URL, user, password, driver) come
from the caller; nothing here logs them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from driftwood.sources.ranges import range_predicates, read_jdbc_ranges


def read_query(spark: SparkSession, url: str, query: str, properties: dict,
               column: str | None = None, lower: int | None = None, upper: int | None = None,
               count: int = 1) -> DataFrame:
    """A SQL query's rows; with ``column`` the query is split into key ranges."""
    table = f"({query}) q"
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return read_jdbc_ranges(spark, url, table, column, lower, upper, count, properties)


def pending_window_query(table: str, run_day: dt.date, created: str = "created_date",
                         pending: str = "dest_url") -> str:
    """Rows still pending on the run day or the day before, with epoch seconds.

    The window is a half-open time range so the database can use an index on
    the creation time; ``int_date`` gives the reader a numeric split column.
    """
    start = run_day - dt.timedelta(days=1)
    end = run_day + dt.timedelta(days=1)
    return (f"SELECT t.*, CAST(EXTRACT(EPOCH FROM t.{created}) AS BIGINT) AS int_date "
            f"FROM {table} t WHERE t.{pending} IS NULL "
            f"AND t.{created} >= TIMESTAMP '{start.isoformat()} 00:00:00' "
            f"AND t.{created} < TIMESTAMP '{end.isoformat()} 00:00:00'")


def read_pending_window(spark: SparkSession, url: str, table: str, run_day: dt.date,
                        properties: dict, ranges: int = 20) -> DataFrame:
    """The pending two-day window of a database table, read in ``ranges`` time ranges."""
    start = dt.datetime.combine(run_day - dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=2)
    return spark.read.jdbc(
        url, f"({pending_window_query(table, run_day)}) w",
        predicates=range_predicates("int_date", int(start.timestamp()), int(end.timestamp()), ranges),
        properties=properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
                batch_size: int = 10_000) -> None:
    """Batched write of a frame into a database table."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str],
                    update_only: bool = False) -> str:
    """``MERGE`` of a staging table into a target: staged rows win on every
    non-key column; unless ``update_only``, staged-only keys are inserted."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    non_keys = [c for c in columns if c not in keys]
    sets = ", ".join(f"{c} = s.{c}" for c in non_keys)
    stmt = f"MERGE INTO {target} t USING {staging} s ON ({on}) WHEN MATCHED THEN UPDATE SET {sets}"
    if not update_only:
        cols = ", ".join(columns)
        vals = ", ".join(f"s.{c}" for c in columns)
        stmt += f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    return stmt


def upsert_table(spark: SparkSession, source: DataFrame, url: str, target: str, keys: list[str],
                 properties: dict, staging: str | None = None, update_only: bool = False) -> None:
    """Upsert ``source`` into a database table with one batched write and one MERGE.

    Columns are discovered from the target at run time and matched by name;
    duplicate source keys are refused before anything is written.
    """
    from driftwood.plans.sync import assert_unique_keys

    assert_unique_keys(source, keys)
    target_columns = spark.read.jdbc(url, f"(SELECT * FROM {target} WHERE 1 = 0) t",
                                     properties=properties).columns
    wanted = [c for c in target_columns if c.lower() in {x.lower() for x in source.columns}]
    own_staging = staging is None
    staging = staging or f"{target}_staging_{uuid.uuid4().hex[:10]}"
    write_table(source.select(*wanted), url, staging, properties, mode="errorifexists")
    try:
        _execute(spark, url, properties, merge_statement(target, staging, keys, wanted, update_only))
    finally:
        if own_staging:
            _execute(spark, url, properties, f"DROP TABLE {staging}")


def _execute(spark: SparkSession, url: str, properties: dict, statement: str) -> None:
    """Run one statement on the database through the JVM's JDBC driver manager."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()
