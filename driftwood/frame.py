"""A named frame that carries the error records of every step that made it.

Bad input is data, not a crash: a fallible step splits its input into the
rows it could handle and error records ``(step, info, message, record)``.
Both halves come from one plan; the error frames of all steps travel with
the result so a job can report, count or threshold them before it writes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ERROR_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("step", StringType()),
    StructField("info", StringType()),
    StructField("message", StringType()),
    StructField("record", StringType()),
])


class ErrorThresholdExceeded(RuntimeError):
    """Raised when a step's errors or the running total pass their limits."""


def error_rows(df: DataFrame, step: str, message: Column, info: str = "",
               record: Column | None = None, key: str | None = None) -> DataFrame:
    """Error records for the rows of ``df`` (already known to be bad).

    ``key`` names a column identifying the record; ``record`` defaults to
    the row as JSON text.
    """
    if record is None:
        record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    key_col = F.col(f"`{key}`").cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.lit(step).alias("step"), F.lit(info).alias("info"),
                     message.cast("string").alias("message"), record.alias("record"))


@dataclass(frozen=True)
class Frame:
    """A ``DataFrame`` with a name and the error frames of the steps behind it."""

    df: DataFrame
    name: str = "frame"
    steps: tuple[tuple[str, DataFrame | None], ...] = field(default_factory=tuple)
    key: str | None = None

    def with_df(self, df: DataFrame, step: str | None = None) -> "Frame":
        steps = self.steps + ((step, None),) if step else self.steps
        return Frame(df, self.name, steps, self.key)

    def transform(self, step: str, fn: Callable[[DataFrame], DataFrame]) -> "Frame":
        """An infallible step."""
        return self.with_df(fn(self.df), step)

    def check(self, step: str, message: Column, info: str = "",
              record: Column | None = None) -> "Frame":
        """A fallible step: rows where ``message`` is non-null become errors.

        ``message`` is an expression giving the reason for a bad row and null
        for a good one.
        """
        tagged = self.df.withColumn("_error_message", message)
        good = tagged.where(F.col("_error_message").isNull()).drop("_error_message")
        bad_rows = tagged.where(F.col("_error_message").isNotNull())
        bad = error_rows(bad_rows, step, F.col("_error_message"), info, record, self.key)
        return Frame(good, self.name, self.steps + ((step, bad),), self.key)

    def with_errors(self, step: str, df: DataFrame, errors: DataFrame) -> "Frame":
        """Attach a step computed elsewhere (e.g. by a Python callback)."""
        return Frame(df, self.name, self.steps + ((step, errors),), self.key)

    @property
    def step_names(self) -> list[str]:
        return [s for s, _ in self.steps]

    def errors(self) -> DataFrame:
        """All error records of every step so far, in one frame."""
        frames = [e for _, e in self.steps if e is not None]
        if not frames:
            return self.df.sparkSession.createDataFrame([], ERROR_SCHEMA)
        result = frames[0]
        for other in frames[1:]:
            result = result.unionByName(other)
        return result

    def errors_count(self) -> int:
        return self.errors().count()

    def stage_errors_count(self) -> int:
        """Errors of the step that made this frame."""
        if not self.steps or self.steps[-1][1] is None:
            return 0
        return self.steps[-1][1].count()

    def error_counts(self) -> DataFrame:
        """One row per fallible step in order: errors, and the running total."""
        spark = self.df.sparkSession
        fallible = [s for s, e in self.steps if e is not None]
        order = spark.createDataFrame([(i, s) for i, s in enumerate(fallible)],
                                      "position int, step string")
        counts = self.errors().groupBy("step").agg(F.count(F.lit(1)).alias("errors"))
        joined = order.join(counts, "step", "left").select(
            "position", "step", F.coalesce("errors", F.lit(0)).alias("errors"))
        from pyspark.sql import Window
        # One row per step, so an unpartitioned window costs nothing.
        running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
        return joined.withColumn("total", F.sum("errors").over(running)).select(
            "step", "errors", "total")

    def threshold_report(self, stage_threshold: int = 0, total_threshold: int = 0) -> DataFrame:
        """Error counts per step with flags for passed limits (0 means no limit)."""
        counts = self.error_counts()
        return counts.select(
            "step", "errors", "total",
            (F.lit(stage_threshold > 0) & (F.col("errors") > stage_threshold)).alias("stage_exceeded"),
            (F.lit(total_threshold > 0) & (F.col("total") > total_threshold)).alias("total_exceeded"))

    def assert_error_threshold(self, stage_threshold: int = 0, total_threshold: int = 0) -> None:
        """Raise before any write when a step's or the running total's errors pass a limit."""
        if stage_threshold <= 0 and total_threshold <= 0:
            return
        report = self.threshold_report(stage_threshold, total_threshold)
        bad = report.where(F.col("stage_exceeded") | F.col("total_exceeded")).take(1)
        if bad:
            row = bad[0]
            raise ErrorThresholdExceeded(
                f"step {row['step']!r}: {row['errors']} errors, {row['total']} in total "
                f"(limits {stage_threshold} per step, {total_threshold} in total)")

    def count(self) -> int:
        """Number of records, error records excluded."""
        return self.df.count()

    def head(self, n: int = 20) -> DataFrame:
        """The first ``n`` records, in no particular order."""
        return self.df.limit(n)

    def num_partitions(self) -> int:
        return self.df.rdd.getNumPartitions()

    def repartition(self, n: int) -> "Frame":
        """Spread the records over ``n`` partitions (a shuffle)."""
        return self.with_df(self.df.repartition(n))

    def coalesce(self, n: int, shuffle: bool = False) -> "Frame":
        """Merge into at most ``n`` partitions; with ``shuffle`` rebalance them evenly."""
        return self.with_df(self.df.repartition(n) if shuffle else self.df.coalesce(n))

    def to_df(self, resolutions: dict[str, str] | None = None) -> DataFrame:
        """The plain DataFrame, resolving choice columns by action first.

        ``resolutions`` maps a top-level column holding a choice struct to an
        action (``cast:<type>``, ``project:<type>`` or ``make_struct``).
        """
        from driftwood.operators.choice import resolve_choice_column
        if not resolutions:
            return self.df
        cols = []
        for f in self.df.schema.fields:
            col = F.col(f"`{f.name}`")
            if f.name in resolutions:
                col = resolve_choice_column(col, f.dataType, resolutions[f.name])
            cols.append(col.alias(f.name))
        return self.df.select(*cols)

    @staticmethod
    def from_df(df: DataFrame, name: str = "frame", key: str | None = None) -> "Frame":
        return Frame(df, name, (), key)
