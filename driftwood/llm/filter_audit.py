"""Tell how filters of documents interact: what each removes, alone, in every order and on average.

Removing documents is a game whose players are the filters: a coalition's worth is the
number of documents that at least one of its filters rejects.  Documents are counted by
the set of filters they fail, so the game has at most 2**n numbers for each part of the
corpus, whatever its size.  From them come

* each step of every order, as the difference between two coalitions, and
* each filter's fair share (Shapley value), as the potential of all filters less the
  potential without that one.  The potential of a coalition (Hart and Mas-Colell) is its
  worth plus the potentials of the coalitions with one filter less, divided by its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.session import read_table, ship_code_with_tasks, spread_small_input

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OUTCOMES = ("good", "toxic")
STEP = ("filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A too short, B repetitive, C in capitals, D holding symbols of markup."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * n_capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], copies: str = "E") -> DataFrame:
    """Count documents by ``part`` (their ``lang``), the filters they fail, and their labels.

    ``filters`` are conditions on ``text``; ``copies`` names one more filter, which rejects
    a text that a document with a smaller ``doc_id`` holds too.  ``fails`` has bit i for
    filter i, copies last.  A null text is empty and a null ``lang`` is the part ``""``.
    A document labelled twice is good, or toxic, if either label says so; rows without a
    ``doc_id`` have no labels and are no copies.  Rows that share a ``doc_id`` and a text
    are not copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    fails = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    judged = spread_small_input(docs.select("doc_id", "lang", text.alias("text"))).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2("text", 256)).alias("digest"),
        fails.alias("fails"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    outcomes = [F.coalesce(name, F.lit(0)).alias(name) for name in OUTCOMES]
    rows = (judged.join(marks, "doc_id", "left").groupBy("doc_id", "part", "digest", "fails", *outcomes)
            .agg(F.count("*").alias("n")))
    # Copies share their filters, so the rows of a text are few: one for each part and label.
    kinds = (rows.groupBy("digest", F.col("doc_id").isNull().alias("unnumbered"), "part", "fails", *OUTCOMES)
             .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    first_id = F.min("first.doc_id").over(Window.partitionBy("digest"))
    copy_bit = F.lit(1 << len(filters))
    unique = F.when(F.col("unnumbered"), F.col("n")).when(F.col("first.doc_id") == F.col("first_id"),
                                                          F.col("first.n")).otherwise(0)
    return (kinds.withColumn("first_id", first_id)
            .select("part", *OUTCOMES, F.explode(F.array(
                F.struct(F.col("fails"), unique.alias("n")),
                F.struct((F.col("fails") + copy_bit).alias("fails"), (F.col("n") - unique).alias("n")))).alias("of"))
            .groupBy("part", F.col("of.fails").alias("fails"), *OUTCOMES).agg(F.sum("of.n").alias("n")))


def worth(counts: Sequence[int]) -> list[int]:
    """Documents that each coalition of filters removes, given documents by the filters they fail."""
    return [sum(n for fails, n in enumerate(counts) if fails & coalition) for coalition in range(len(counts))]


def potentials(worths: Sequence[int], players: int) -> list[int]:
    """``players!`` times the potential of every coalition, which is a whole number."""
    found = [0] * len(worths)
    for coalition in range(1, len(worths)):      # smaller coalitions have smaller numbers
        less = sum(found[coalition ^ 1 << i] for i in range(players) if coalition >> i & 1)
        found[coalition] = (factorial(players) * worths[coalition] + less) // coalition.bit_count()
    return found


def orders(counts: Sequence[int], good: Sequence[int], toxic: Sequence[int], names: str) -> Iterator[tuple]:
    """All steps of all orders of the filters ``names``, from documents by the filters they fail."""
    total, everyone, n = sum(counts), len(counts) - 1, len(names)
    removed, good_lost, toxic_lost = worth(counts), worth(good), worth(toxic)
    potential = potentials(removed, n)
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            now, without = before | 1 << i, everyone ^ 1 << i
            here = removed[now] - removed[before]
            yield ("".join(names[j] for j in order), step, total - removed[now], here, removed[1 << i] - here,
                   removed[everyone] - removed[without], good_lost[now] - good_lost[before],
                   toxic_lost[now] - toxic_lost[before], potential[everyone] - potential[without])
            before = now


def audit(failed: DataFrame, names: str) -> DataFrame:
    """Every step of every order of filters, for each ``part`` of :func:`failures`.

    ``kept`` documents are left after the step and ``removed`` went in it; ``redundant``
    ones fail its filter but went earlier, ``unique_fails`` fail no other filter.
    ``shapley`` is what the filter removes summed over all orders.  An empty table has no
    parts and so gives no rows.
    """
    ship_code_with_tasks()
    size = 1 << len(names)
    columns = ["part", *(field.split()[0] for field in STEP.split(", "))]

    def play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                counts, good, toxic = [0] * size, [0] * size, [0] * size
                for cell in cells:
                    for table, weight in ((counts, 1), (good, cell["good"]), (toxic, cell["toxic"])):
                        table[cell["fails"]] += int(cell["n"] * weight)
                yield pd.DataFrame([(part, *row) for row in orders(counts, good, toxic, names)], columns=columns)

    cells = failed.groupBy("part").agg(F.collect_list(F.struct("fails", *OUTCOMES, "n")).alias("cells"))
    return cells.mapInPandas(play, f"part string, {STEP}")


def audit_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How five text filters interact over all documents, by language."""
    filters = text_filters(F.col("text"))
    return audit(failures(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), filters),
                 "".join(filters) + "E")
