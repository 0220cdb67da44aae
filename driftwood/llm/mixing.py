"""Mix the sources of a corpus to target weights by capped water-filling.

Every source has a weight; together the sources share the corpus's total number
of words.  A source can be repeated only so often before its text stops
teaching anything new, so its target stops at a maximum number of epochs and
what it cannot take is shared among the others by weight, until no target is
above its cap.  Sampling then turns targets into repetitions: every document of
a source is taken as often as the whole part of target / size says, and
documents in a seeded order are taken once more until the target is reached.
Only the document on that edge is taken in part.

Everything is DataFrame work.  Texts are read once, to count words; after that
only narrow rows (id, source, size) move.  A source is cut into buckets of its
seeded order, so a source that holds a third of the corpus is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.session import cut_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 20
DOCS_PER_BUCKET = 10_000


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its documents, words and weight.

    Sources in code-point order, the null source last, get ``weights`` in turn.
    The ordering runs over one row per source, not over documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    return (sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (turn % len(weights) + 1).cast("int"))))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` words to each source: weighted shares, capped at ``max_epochs``.

    The level is what one unit of weight receives.  Capping a source frees words
    for the others, which raises the level, which may cap more sources; the loop
    ends when a level caps no further source.  Each turn is one aggregation.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, level = sources.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    while total:
        above = F.col("weight") * F.lit(level) > cap
        spent, free = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        raised = (total - (spent or 0.0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(level or 0.0)), cap))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
             seed: int = SEED) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; the result adds
    ``source_size``, ``target`` (its source's) and ``taken``, the words taken with
    repeats counted.  A source's taken words equal its target to within one word.

    Null sources form one source.  Empty documents and sources take nothing.
    Repeated rows count as documents of their own.  An empty table gives an empty
    result.  The same rows and seed always give the same mix.
    """
    sources = fill_targets(cut_lineage(source_weights(sizes, weights), sizes.sparkSession, "sources"), max_epochs)
    epochs = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    sources = (sources.withColumn("epochs", epochs)
               .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
               .withColumn("buckets", F.ceil(F.col("source_docs") / DOCS_PER_BUCKET))
               .withColumnRenamed("source", "of"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    docs = (sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("draw", draw)
            .withColumn("bucket", F.floor(F.col("draw") * F.col("buckets"))))
    earlier = (Window.partitionBy("in_source").orderBy("in_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (docs.groupBy(F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"))
               .agg(F.sum("size").alias("bucket_size"))
               .withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))))
    before = (Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("bucket_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    once_more = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start))
    return (docs.join(buckets, F.col("source").eqNullSafe(F.col("in_source"))
                      & (F.col("bucket") == F.col("in_bucket")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + once_more).cast("long").alias("taken")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and word count of every document, written once.

    Counting words reads whole texts; the mix needs the counts several times.
    """
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                       docs.sparkSession, "sizes")


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
              seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Returns the columns of ``docs``.  Repetitions are rows of their own with the same
    ``doc_id``, and no text is cut: the one document of a source that the mix takes in
    part is taken once more if at least half of it is wanted, else not.  A source thus
    comes within half of that document of its target.  Documents that the mix does not
    take are left out.  Rows that repeat a ``doc_id`` are taken alike.  Rows without a
    ``doc_id`` are passed on once as they are, and count towards no target.
    """
    unnamed, docs = docs.where("doc_id IS NULL"), docs.where("doc_id IS NOT NULL")
    plan = (plan_mix(document_sizes(docs), weights, max_epochs, seed)
            .groupBy(F.col("doc_id").alias("mix_id"))
            .agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
            .where("taken > 0"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = (docs.select(F.struct("*").alias("doc"))
             .join(plan.select("mix_id", times.alias("times")).where("times > 0"), F.col("doc.doc_id") == F.col("mix_id"))
             .select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))))
    return mixed.select("doc.*").union(unnamed)


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all documents takes."""
    docs = read_table(spark, tables, "documents")
    return plan_mix(document_sizes(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
