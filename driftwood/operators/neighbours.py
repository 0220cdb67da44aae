"""Values of the next or previous row of a key, also for keys with very many rows.

A window gives one task all rows of a key.  Here a key with more than ``rows_per_range``
rows is cut into ranges of its order column; each range is a window of its own, and the
row at its edge gets its neighbour from the nearest range that has rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import cut_lineage

ROWS_PER_RANGE = 1_000_000


def large_keys(rows: DataFrame, key: str, position: str, rows_per_range: int) -> DataFrame:
    """Keys with more than ``rows_per_range`` rows, with the start and width of their ranges."""
    counted = rows.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(position).alias("_start"), F.max(position).alias("_end"))
    width = (F.col("_end") - F.col("_start")) / F.ceil(F.col("_rows") / rows_per_range)
    return counted.where((F.col("_rows") > rows_per_range) & F.col("_key").isNotNull()).select(
        "_key", "_start", width.alias("_width"))


def _range(position: str) -> Column:
    """Number of the row's range; rows without a position come first, as they do in the order."""
    inside = F.floor((F.col(position) - F.col("_start")) / F.nullif("_width", F.lit(0.0)))
    return F.when(F.col("_key").isNull(), 0).when(F.col(position).isNull(), -1).otherwise(F.coalesce(inside, F.lit(0)))


def with_neighbour(rows: DataFrame, key: str, order: Sequence[str], columns: Mapping[str, str], previous: bool = False,
                   rows_per_range: int = ROWS_PER_RANGE, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with values of the next row of the same key, or of the ``previous`` one.

    ``columns`` maps new names to the columns they are taken from; they are null where a
    key has no further row.  Rows are ordered by ``order``, nulls first; its first column
    must be a whole number and cuts the ranges, so rows that share its value stay together.
    Rows with a null key form one group that is not cut.  ``counted`` may name a cheaper
    frame with the same keys and positions to find large keys in; repeats there do no harm.
    """
    position = order[0]
    taken = F.struct(*[F.col(source).alias(name) for name, source in columns.items()])
    by = [F.col(c).desc_nulls_last() if previous else F.col(c).asc_nulls_first() for c in order]
    results = [F.col("_next").getField(name).alias(name) for name in columns]
    large = cut_lineage(large_keys(rows if counted is None else counted, key, position, rows_per_range),
                        rows.sparkSession, "large-keys")
    if large.isEmpty():
        return rows.withColumn("_next", F.lead(taken).over(Window.partitionBy(key).orderBy(*by))).select(*rows.columns, *results)

    ranged = rows.join(large, F.col(key) == F.col("_key"), "left").withColumn("_range", _range(position))
    # Structs compare field by field with nulls first, like the order itself.
    pick = F.max_by if previous else F.min_by
    edges = ranged.where(F.col("_key").isNotNull()).groupBy("_key", "_range").agg(
        pick(taken, F.struct(*order)).alias("_edge"))
    along = Window.partitionBy("_key").orderBy(F.desc("_range") if previous else F.asc("_range"))
    edges = edges.select(F.col("_key").alias("_edge_key"), F.col("_range").alias("_edge_range"),
                         F.lead("_edge").over(along).alias("_beyond"))
    inside = F.lead(taken).over(Window.partitionBy(key, "_range").orderBy(*by))
    return (ranged.withColumn("_inside", inside)
            .join(edges, (F.col("_key") == F.col("_edge_key")) & (F.col("_range") == F.col("_edge_range")), "left")
            .withColumn("_next", F.coalesce("_inside", "_beyond"))
            .select(*rows.columns, *results))
