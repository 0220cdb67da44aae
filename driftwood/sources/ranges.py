"""Reading a table in parallel ranges of an integer key.

Range bounds only split the work: the first range also takes every key
below the lower bound and null keys, the last takes every key above the
upper bound, so no row is ever filtered out.  The same predicates drive a
JDBC read (one database query per range) or a split of any other frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, count: int) -> list[str]:
    """SQL predicates covering every value of ``column`` exactly once."""
    if count < 1:
        raise ValueError("count must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower
    count = max(1, min(count, span)) if span > 0 else 1
    stride = span / count
    bounds = [lower + round(stride * i) for i in range(1, count)]
    col = f"`{column}`"
    if not bounds:
        return [f"{col} IS NULL OR {col} = {col}"]
    preds = [f"{col} < {bounds[0]} OR {col} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{col} >= {lo} AND {col} < {hi}")
    preds.append(f"{col} >= {bounds[-1]}")
    return preds


def range_index(column: str, lower: int, upper: int, count: int):
    """A column expression giving each row the index of its key range (from 0)."""
    from pyspark.sql import functions as F

    index = None
    for i, pred in enumerate(range_predicates(column, lower, upper, count)):
        index = F.when(F.expr(pred), i) if index is None else index.when(F.expr(pred), i)
    return index


def read_ranges(df: DataFrame, column: str, lower: int, upper: int, count: int,
                tag: str = "key_range") -> DataFrame:
    """Every row of ``df`` exactly once, labelled with its key range in ``tag``.

    A file source is already read in parallel splits, so the ranges only
    label rows in a single scan; nothing is filtered, shuffled or read twice
    (a label nobody selects is never computed).  Databases are read one
    query per range with :func:`read_jdbc_ranges`.
    """
    return df.withColumn(tag, range_index(column, lower, upper, count))


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, count: int, properties: dict | None = None) -> DataFrame:
    """A database table or ``(subquery) alias`` read in parallel key ranges.

    Each range becomes one partition and one query; rows outside the bounds
    still arrive, in the first or last range.
    """
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, count),
                           properties=properties or {})


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict | None = None) -> tuple[int, int]:
    """The key's minimum and maximum, read with one aggregate query."""
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                          properties=properties or {}).first()
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])
