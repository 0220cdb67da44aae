"""Replicating a record table from its change log, run by run, and its full history.

Every run writes the replicated table to a folder of its own and then one small row
that names this folder and the position in the log.  The next run starts from the last
such row.  A run that stops before the row is written leaves a folder nobody reads, so
it can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import relational
from driftwood.operators.neighbours import ROWS_PER_RANGE, with_neighbour
from driftwood.plans.sync import KEY, compact_changes
from driftwood.session import read_table, work_path

IMAGE = ["created_at", "title", "status", "owner_id", "score"]
RUNS = ("run int, inserts bigint, updates bigint, deletes bigint, last_seq bigint, table_rows bigint, "
        "snapshot string")


class Replica:
    """A replicated table under ``root`` with the log position it stands at."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> DataFrame:
        """One row per finished run."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/runs")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], RUNS)
        return self.spark.read.schema(RUNS).parquet(f"{self.root}/runs")

    def table(self) -> DataFrame:
        """The table after the last finished run."""
        return self.spark.read.parquet(self.runs().orderBy(F.desc("run")).first()["snapshot"])

    def write(self, full_load: DataFrame, changes: DataFrame, upto: int | None = None,
              reload: bool = False) -> tuple[str, dict]:
        """Write the next state of the table; nothing counts until :meth:`commit` records it.

        The first run, and any with ``reload``, starts from ``full_load`` and the log's
        beginning; every other resumes behind the recorded position.
        """
        last = self.runs().orderBy(F.desc("run")).first()
        fresh = reload or last is None
        position = None if fresh else last["last_seq"]
        empty = [F.lit(None).cast("bigint").alias("last_change_seq"), F.lit(None).cast("timestamp").alias("last_changed_at")]
        base = full_load.select(KEY, *IMAGE, *empty) if fresh else self.spark.read.parquet(last["snapshot"])
        new = changes.select(KEY, "change_seq", "op", "changed_at", *IMAGE)
        if position is not None:
            new = new.where(F.col("change_seq") > position)
        if upto is not None:
            new = new.where(F.col("change_seq") <= upto)
        latest = compact_changes(new, KEY)
        live = latest.where("op <> 'D'").select(KEY, *IMAGE, F.col("change_seq").alias("last_change_seq"),
                                               F.col("changed_at").alias("last_changed_at"))
        snapshot = work_path(self.spark, "replica")
        relational.anti_join(base, latest.select(KEY), [KEY]).unionByName(live).write.parquet(snapshot)
        applied = {row["op"]: row["n"] for row in new.select("op", "change_seq").distinct().groupBy("op")
                   .agg(F.count("*").alias("n")).collect()}
        reached = new.agg(F.max("change_seq")).first()[0]
        return snapshot, {"run": last["run"] + 1 if last else 1, "inserts": applied.get("I", 0),
                          "updates": applied.get("U", 0), "deletes": applied.get("D", 0),
                          "last_seq": position if reached is None else reached}

    def commit(self, snapshot: str, counts: dict) -> None:
        """Record a written state and the position it stands at."""
        rows = self.spark.read.parquet(snapshot).count()
        self.spark.createDataFrame([{**counts, "table_rows": rows, "snapshot": snapshot}], RUNS) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def run(self, full_load: DataFrame, changes: DataFrame, upto: int | None = None, reload: bool = False) -> None:
        """Apply what is new in ``changes`` and record the position."""
        self.commit(*self.write(full_load, changes, upto, reload))


def resume_replication(spark: SparkSession, tables: str, cut: int | None = None) -> DataFrame:
    """Replicate record_source in two runs, the first up to change ``cut``; one row per run.

    Without ``cut`` the first run ends halfway between the log's first and last change.
    """
    source, changes = (read_table(spark, tables, name) for name in ("record_source", "record_changes"))
    if cut is None:
        low, high = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
        cut = 0 if low is None else (low + high) // 2
    replica = Replica(spark, work_path(spark, "replication"))
    replica.run(source, changes, upto=cut)
    replica.run(source, changes)
    return replica.runs().drop("snapshot")


RESUME_REPLICATION_SQL = """
WITH cut AS (SELECT (min(change_seq) + max(change_seq)) // 2 AS c FROM record_changes),
runs AS (SELECT 1 AS run, c AS upto, NULL AS after FROM cut
         UNION ALL SELECT 2, (SELECT max(change_seq) FROM record_changes), c FROM cut),
counted AS (
  SELECT run, count(DISTINCT change_seq) FILTER (op = 'I') AS inserts,
    count(DISTINCT change_seq) FILTER (op = 'U') AS updates, count(DISTINCT change_seq) FILTER (op = 'D') AS deletes
  FROM runs LEFT JOIN record_changes ON change_seq <= upto AND (after IS NULL OR change_seq > after) GROUP BY run),
state AS (
  SELECT run, record_id, max(change_seq) AS seq, arg_max(op, change_seq) AS op
  FROM runs JOIN record_changes ON change_seq <= upto GROUP BY ALL)
SELECT run, inserts, updates, deletes, (SELECT max(seq) FROM state s WHERE s.run = r.run) AS last_seq,
  (SELECT count(*) FROM state s WHERE s.run = r.run AND op <> 'D')
  + (SELECT count(*) FROM record_source t
     WHERE NOT EXISTS (SELECT 1 FROM state s WHERE s.run = r.run AND s.record_id = t.record_id)) AS table_rows
FROM counted r
"""


def history(full_load: DataFrame, changes: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Every version of every record with the changes that started and ended it.

    Records with more than ``rows_per_range`` changes are spread over several tasks.
    """
    first = full_load.select(KEY, F.lit(None).cast("bigint").alias("from_seq"), F.lit(None).cast("timestamp").alias("valid_from"),
                             F.lit("I").alias("op"), *IMAGE)
    logged = changes.select(KEY, F.col("change_seq").alias("from_seq"), F.col("changed_at").alias("valid_from"), "op",
                            *IMAGE).distinct()
    versions = with_neighbour(first.unionByName(logged), KEY, ["from_seq"], {"to_seq": "from_seq", "valid_to": "valid_from"},
                              rows_per_range=rows_per_range,
                              counted=changes.select(KEY, F.col("change_seq").alias("from_seq")))
    return (versions.where("op <> 'D'")
            .select(KEY, "from_seq", "to_seq", "valid_from", "valid_to", F.col("to_seq").isNull().alias("is_current"),
                    *IMAGE))


def record_history(spark: SparkSession, tables: str) -> DataFrame:
    """All versions of the records of record_source, from its change log."""
    return history(read_table(spark, tables, "record_source"), read_table(spark, tables, "record_changes"))


RECORD_HISTORY_SQL = """
WITH versions AS (
  SELECT record_id, NULL::BIGINT AS from_seq, NULL::TIMESTAMPTZ AS valid_from, 'I' AS op,
         created_at, title, status, owner_id, score FROM record_source
  UNION ALL
  SELECT DISTINCT record_id, change_seq, changed_at, op, created_at, title, status, owner_id, score FROM record_changes),
ended AS (SELECT *, lead(from_seq) OVER w AS to_seq, lead(valid_from) OVER w AS valid_to FROM versions
          WINDOW w AS (PARTITION BY record_id ORDER BY from_seq NULLS FIRST))
SELECT record_id, from_seq, to_seq, valid_from, valid_to, to_seq IS NULL AS is_current,
       created_at, title, status, owner_id, score
FROM ended WHERE op <> 'D'
"""
