"""Connected components of a graph given as edges, by alternating star operations.

Each turn hangs a node's neighbours onto the smallest node it can see, first those
larger than the node, then those smaller; the number of turns grows with the logarithm
of the graph.  Edges lead from the larger node ``a`` to the smaller ``b`` throughout and
are never more than at the start.  A turn shuffles them three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import cut_lineage


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Each edge leads on to the least neighbour of its smaller node, if that has one below itself."""
    least = edges.groupBy(F.col("a").alias("via")).agg(F.min("b").alias("least"))
    return (edges.join(least, F.col("b") == F.col("via"), "left")
            .select("a", F.coalesce("least", "b").alias("b"), F.col("least").isNotNull().alias("moved")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are connected with the least of these; repeated edges go."""
    around = Window.partitionBy("a").orderBy("b")
    own = F.col("b") == F.col("least")
    return (edges.select("*", F.first("b").over(around).alias("least"), F.lag("b").over(around).alias("before"))
            .where("before IS NULL OR before <> b")
            .select(F.when(own, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"),
                    (F.col("moved") | ~own).alias("moved")))


def component_stars(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every other node of a component."""
    spark = edges.sparkSession
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                                         F.lit(False).alias("moved"))
    edges = cut_lineage(_hang_smaller(edges), spark, "edges")
    while True:
        edges = cut_lineage(_hang_smaller(_hang_larger(edges)), spark, "edges")
        if edges.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Loops and repeated edges do no harm; nodes without an edge to another do not appear.
    """
    stars = component_stars(edges)
    return stars.union(stars.select("component", "component").distinct())
