"""Find rows that describe the same entity, learning from judged pairs.

Three steps, each usable alone: rows that share a key become candidate pairs, a logistic
model scores them from how their values compare, and grouping turns scored pairs into
entities.  A group forms around one row that all its members match directly, so two
entities that are only linked through rows in between stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.session import cut_lineage

# A value that more rows than this share (a switchboard's number) tells nobody apart.
MOST_SHARED = 100


def candidate_pairs(rows: DataFrame, key: str, blocks: Sequence[Column], most_shared: int = MOST_SHARED) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``key`` whose rows have a value of ``blocks`` in common.

    Null values pair nobody.  Nor do values that more than ``most_shared`` rows hold, so
    each row has a bounded number of candidates; such rows can meet by another block.
    """
    values = F.array_compact(F.array(*[F.when(block.isNotNull(), F.concat(F.lit(f"{i}:"), block))
                                       for i, block in enumerate(blocks)]))
    held = rows.select(F.col(key).alias("row"), F.explode(values).alias("value")).distinct()
    telling = held.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n").between(2, most_shared))
    held = held.join(telling.select("value"), "value")
    return (held.withColumnRenamed("row", "a").join(held.withColumnRenamed("row", "b"), "value")
            .where("a < b").select("a", "b").distinct())


def judged_pairs(labels: DataFrame, left: str, right: str, same: str) -> DataFrame:
    """Each judged pair once, as ``a`` < ``b`` with ``same``; contradicting and null judgements teach nothing."""
    return (labels.where(F.col(same).isNotNull() & (F.col(left) != F.col(right)))
            .groupBy(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
            .agg(F.min(same).alias("same"), F.max(same).alias("_max")).where("same = _max").drop("_max"))


def learn(compared: DataFrame, features: Sequence[str], penalty: float = 0.01) -> LogisticRegressionModel | None:
    """A model of ``same`` from the numeric ``features``; None unless both judgements occur."""
    if compared.select("same").distinct().count() < 2:
        return None
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        compared.select(*features, F.col("same").cast("double").alias("label")))
    return LogisticRegression(regParam=penalty).fit(data)


def score(compared: DataFrame, features: Sequence[str], model: LogisticRegressionModel | None) -> DataFrame:
    """``a``, ``b`` and ``score``, how likely the two are the same; 0 without a model."""
    if model is None:
        return compared.select("a", "b", F.lit(0.0).alias("score"))
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(compared.select("a", "b", *features))
    return model.transform(data).select("a", "b", vector_to_array("probability")[1].alias("score"))


def group_matches(matches: DataFrame) -> DataFrame:
    """``row`` and ``centre`` for every row of the matching pairs ``a``, ``b``, ``score``.

    In each turn the rows with the strongest matches around them become centres, every
    other row beside a centre joins the one it matches best, and both leave.  Ties go to
    the smaller number.  Rows that are left without a match are their own centre.
    """
    spark = matches.sparkSession
    left = cut_lineage(matches.select("a", "b", "score").union(matches.select("b", "a", "score")), spark, "matches")
    everyone, done = left.select(F.col("a").alias("row")).distinct(), []
    while not left.isEmpty():
        strength = left.groupBy("a").agg(F.struct(F.round(F.sum("score"), 6), -F.col("a")).alias("rank"))
        around = (left.join(strength.toDF("b", "other"), "b").groupBy("a").agg(F.max("other").alias("other"))
                  .join(strength, "a"))
        centres = around.where("rank > other").select(F.col("a").alias("centre"))
        members = (left.join(centres, F.col("b") == F.col("centre")).groupBy(F.col("a").alias("row"))
                   .agg(F.max(F.struct("score", -F.col("centre"))).alias("best"))
                   .select("row", (-F.col("best")["col2"]).alias("centre")))
        placed = cut_lineage(members.union(centres.select("centre", "centre")), spark, "placed")
        done.append(placed)
        gone = placed.select("row")
        left = cut_lineage(left.join(gone.toDF("a"), "a", "left_anti").join(gone.toDF("b"), "b", "left_anti")
                           .select("a", "b", "score"), spark, "matches")
    placed = done[0] if done else everyone.select("row", F.col("row").alias("centre"))
    for more in done[1:]:
        placed = placed.union(more)
    return everyone.join(placed, "row", "left").select("row", F.coalesce("centre", "row").alias("centre"))


def shares(groups: DataFrame, judged: DataFrame) -> dict[str, float | int | None]:
    """How far ``groups`` (``row``, ``entity``) agree with judged pairs.

    ``precision`` is the share of grouped pairs that were judged the same, ``recall`` the
    share of pairs judged the same that were grouped; None where there are no such pairs.
    """
    placed = (judged.join(groups.toDF("a", "of_a"), "a").join(groups.toDF("b", "of_b"), "b")
              .select("same", (F.col("of_a") == F.col("of_b")).alias("grouped")))
    both, grouped, same = placed.agg(F.count_if(F.col("same") & F.col("grouped")), F.count_if("grouped"), F.count_if("same")).first()
    return {"precision": both / grouped if grouped else None, "recall": both / same if same else None,
            "grouped": grouped, "same": same}
