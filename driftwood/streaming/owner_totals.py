"""Totals per owner, kept right batch by batch while changes of records stream in.

Each batch looks up the records it changes and the totals of their owners, and adds new
rows for just those; the newest row of a record or owner counts.  Both are written as one
recorded load, so a batch that stops halfway or runs again changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import cut_lineage, read_table, work_path
from driftwood.sources.load_log import LoadLog
from driftwood.streaming import micro_batch

RECORDS = "record_id bigint, seq bigint, live boolean, owner_id bigint, score double"
# Sums are decimals: they come out the same in any order, and taking a score off again leaves no rest.
SUM = "decimal(38,12)"
TOTALS = f"owner_id bigint, version bigint, records bigint, scored bigint, total {SUM}"
BEFORE_CHANGES = -1


def _part(state: str, sign: int) -> Column:
    """What a record in ``state`` adds to its owner's totals, or takes off them."""
    record = F.col(state)
    return F.struct(record["owner_id"].alias("owner_id"), F.lit(sign).alias("records"),
                    F.when(record["score"].isNotNull(), sign).otherwise(0).alias("scored"),
                    F.coalesce(record["score"] * sign, F.lit(0.0)).cast(SUM).alias("total"),
                    F.coalesce(record["live"], F.lit(False)).alias("live"))


def _newest(records: DataFrame) -> DataFrame:
    return records.groupBy("record_id").agg(F.max_by(F.struct("seq", "live", "owner_id", "score"), "seq").alias("state"))


class OwnerTotals:
    """Totals under ``root``.  Scores must be finite and count to 12 decimal places."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.log = spark, LoadLog(spark, root)

    def load(self, table: DataFrame) -> None:
        """Start from the table as it was before the first change; does nothing if that was done."""
        rows = table.select("record_id", F.lit(BEFORE_CHANGES).cast("bigint").alias("seq"), F.lit(True).alias("live"),
                            "owner_id", "score")
        self._apply(rows, BEFORE_CHANGES)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Take in one batch of changes, in any order and with repeats; of a record, the highest change_seq wins."""
        self._apply(changes.select("record_id", F.col("change_seq").alias("seq"), (F.col("op") != "D").alias("live"),
                                   "owner_id", "score"), batch_id)

    def _apply(self, rows: DataFrame, version: int) -> None:
        load = f"batch-{version}"
        if self.log.has(load):
            return
        new = _newest(rows)
        known = _newest(self.log.read("records", RECORDS).join(new, "record_id", "left_semi"))
        changed = new.join(known.withColumnRenamed("state", "old"), "record_id", "left") \
            .where(F.col("old").isNull() | (F.col("state.seq") > F.col("old.seq")))
        changed = cut_lineage(changed, self.spark, "changed-records")

        parts = changed.select(F.explode(F.array(_part("state", 1), _part("old", -1))).alias("part")).select("part.*").where("live")
        moved = parts.groupBy("owner_id").agg(*[F.sum(c).alias(c) for c in ("records", "scored", "total")])
        before = self.log.read("totals", TOTALS).join(moved.select(F.col("owner_id").alias("_owner")),
                                                      F.col("owner_id").eqNullSafe(F.col("_owner")), "left_semi")
        sums = moved.unionByName(self._latest(before)).groupBy("owner_id").agg(
            F.lit(version).cast("bigint").alias("version"), F.sum("records").alias("records"), F.sum("scored").alias("scored"),
            F.sum("total").cast(SUM).alias("total"))
        self.log.write(load, {"records": changed.select("record_id", "state.*"), "totals": sums})

    @staticmethod
    def _latest(totals: DataFrame) -> DataFrame:
        return totals.groupBy("owner_id").agg(F.max_by(F.struct("records", "scored", "total"), "version").alias("t")) \
            .select("owner_id", "t.*")

    def totals(self) -> DataFrame:
        """Owners that have records now: ``records``, those with a score (``scored``) and their mean, ``avg_score``."""
        mean = F.when(F.col("scored") > 0, F.col("total").cast("double") / F.col("scored"))
        return self._latest(self.log.read("totals", TOTALS)).where("records > 0").select(
            "owner_id", "records", "scored", mean.alias("avg_score"))


def owner_totals_live(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per owner of record_source after streaming in all of record_changes."""
    root = work_path(spark, "owner-totals")
    owners = OwnerTotals(spark, f"{root}/totals")
    owners.load(read_table(spark, tables, "record_source"))
    changes = f"{tables.rstrip('/')}/record_changes.parquet"
    stream = micro_batch.read_stream_files(spark, changes, "parquet", spark.read.parquet(changes).schema)
    micro_batch.run_with_retries(lambda: micro_batch.for_each_batch(stream, owners.apply, f"{root}/checkpoint", available_now=True))
    return owners.totals()


OWNER_TOTALS_LIVE_SQL = """
WITH last AS (SELECT record_id, arg_max({'op': op, 'owner_id': owner_id, 'score': score}, change_seq) AS c
              FROM record_changes GROUP BY 1),
state AS (SELECT c.owner_id AS owner_id, c.score AS score FROM last WHERE c.op <> 'D'
          UNION ALL
          SELECT owner_id, score FROM record_source WHERE record_id NOT IN (SELECT record_id FROM last))
SELECT owner_id, count(*) AS records, count(score) AS scored, avg(score) AS avg_score FROM state GROUP BY 1
"""
