"""Exact top-k search over vectors by distributed histogram selection.

Every query is scored against every vector.  Instead of sorting scores, each pass
counts them in a histogram per query and sums the histograms of all tasks; the
bin that holds the k-th highest score becomes the range of the next, finer
histogram, until a bin is one score wide.  A last pass keeps what lies at or
above that score.  Only counts and the final few rows leave a task, and ties are
broken by the smaller id.

Queries are taken in blocks of bounded size, so what is broadcast does not grow
with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.session import cut_lineage, read_table, ship_code_with_tasks

TOP = 5
QUERY_EVERY = 50
QUERIES_PER_BLOCK = 2048
BINS = 1024
ROWS_PER_STEP = 1024
SCALE = 256


class Ranges(NamedTuple):
    """Per query: the scores ``low .. low + width * BINS - 1`` hold its k-th highest
    score, ``above`` scores lie higher, and a bin of the histogram is ``width`` wide."""

    low: np.ndarray
    above: np.ndarray
    width: int


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and integer components ``floor(256 * x)``, without null vectors and
    those that hold a null, an infinity or not-a-number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
                    .alias("vector")))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """Each query's ``k`` highest inner products with the rows of ``vectors``.

    Both frames have ``vec_id`` and ``vector`` (whole numbers; products below
    2**53 are exact).  A query is not compared with rows of its own id.
    Fewer than ``k`` candidates are all returned.  Repeated rows are candidates of
    their own.  Empty frames give an empty result.
    """
    ship_code_with_tasks()
    spark = vectors.sparkSession
    width, largest = vectors.agg(F.max(F.size("vector")),
                                 F.max(F.array_max(F.transform("vector", F.abs)))).first()
    blocks = -(-queries.count() // QUERIES_PER_BLOCK)
    found = [_search_block(vectors, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect(),
                           int(width or 0), int(largest or 0), k)
             for block in range(blocks if width is not None else 0)]
    found = [rows for rows in found if rows is not None]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    result = found[0]
    for rows in found[1:]:
        result = result.union(rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_block(vectors: DataFrame, rows: list, width: int, largest: int, k: int) -> DataFrame | None:
    """Candidates for one block of queries: every row that can be among its top ``k``."""
    if not rows:
        return None
    ids = np.array([row["vec_id"] for row in rows], np.int64)
    matrix = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        matrix[i, :len(row["vector"])] = row["vector"]
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast((ids, matrix))
    reach = int(np.abs(matrix).sum(axis=1).max()) * largest + 1     # no score lies beyond
    bin_width = 1
    while bin_width * BINS < 2 * reach:
        bin_width *= BINS
    ranges = Ranges(np.full(len(ids), -reach, np.int64), np.zeros(len(ids), np.int64), bin_width)
    while True:
        counts = (vectors.mapInArrow(_histograms(shared, ranges, width, k),
                                     "query int, needed long, bin int, n long")
                  .groupBy("query", "needed", "bin").agg(F.sum("n").alias("n")))
        ranges, finest = _refine(ranges, counts), ranges.width == 1
        if finest:
            return vectors.mapInArrow(_at_least(shared, ranges.low, width, k),
                                      "query_id long, vec_id long, score long")


def _steps(batches: Iterator[pa.RecordBatch], shared, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids in ascending order, scores (a column per query), and where a row meets its own query."""
    own, matrix = shared.value
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_STEP):
            rows = batch.slice(start, ROWS_PER_STEP)
            ids = rows.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            scores = as_matrix(rows.column("vector"), width)[order] @ matrix.T
            yield ids[order], scores.astype(np.int64), ids[order][:, None] == own


def _histograms(shared, ranges: Ranges, width: int, k: int):
    """Count the scores of a task in each query's range.

    Bins below a task's own k-th score can't hold the k-th score of all tasks, so
    only the upper bins are sent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(ranges.low)
        total = np.zeros((n, BINS), np.int64)
        for _, scores, self_match in _steps(batches, shared, width):
            bins = (scores - ranges.low) // ranges.width
            row, query = np.nonzero((bins >= 0) & (bins < BINS) & ~self_match)
            total += np.bincount(query * BINS + bins[row, query], minlength=n * BINS).reshape(n, BINS)
        needed = k - ranges.above
        higher = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        query, bins = np.nonzero((total > 0) & (higher < needed[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(needed[query], pa.int64()), pa.array(bins, pa.int32()),
             pa.array(total[query, bins], pa.int64())], ["query", "needed", "bin", "n"])
    return count


def _refine(ranges: Ranges, counts: DataFrame) -> Ranges:
    """Narrow each query's range to the bin that holds its k-th highest score.

    One row per query of the block comes back to the driver.
    """
    higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
    chosen = (counts.withColumn("higher", higher).where("higher < needed")
              .groupBy("query").agg(F.min_by(F.struct("bin", "higher"), "bin").alias("kth")).collect())
    low, above = ranges.low.copy(), ranges.above.copy()
    for row in chosen:
        low[row["query"]] += row["kth"]["bin"] * ranges.width
        above[row["query"]] += row["kth"]["higher"]
    return Ranges(low, above, ranges.width // BINS)


def _at_least(shared, lowest: np.ndarray, width: int, k: int):
    """Rows that score above ``lowest``, and of those that equal it the first ``k`` by id."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value[0]
        for ids, scores, self_match in _steps(batches, shared, width):
            ties = (scores == lowest) & ~self_match
            row, query = np.nonzero((scores > lowest) & ~self_match | ties & (ties.cumsum(axis=0) <= k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[query]), pa.array(ids[row]), pa.array(scores[row, query])],
                ["query_id", "vec_id", "score"])
    return select


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows, by inner product, of every fiftieth embedding."""
    vectors = cut_lineage(usable_vectors(read_table(spark, tables, "embeddings")), spark, "vectors")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return top_scores(vectors, queries)
