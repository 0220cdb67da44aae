"""Identify the language of documents from TF-IDF weighted character n-grams.

Single characters, pairs and triples are hashed into a fixed number of buckets.
How many documents hold each bucket is counted over all documents that may be
learned from; a sparse multinomial logistic regression is then fitted on a bounded
sample of them, and a temperature, chosen on a part of the sample that the fit
did not see, turns its scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.ftrl import Example, softmax, train
from driftwood.llm.words import text_blocks
from driftwood.session import read_table, ship_code_with_tasks

BUCKETS = 1 << 14
# Most documents the model is fitted on, shared evenly by the languages.
SAMPLE = 6_000
SLICES = 64
EPOCHS, ALPHA, L1, L2 = 4, 1.0, 0.5, 0.1
UNKNOWN = "und"


class Model(NamedTuple):
    """Languages, IDF weight per bucket, weights (bucket x language) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def bucket_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each bucket of its character n-grams occurs."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    orders, grams = [], np.zeros(len(chars), np.uint64)
    for n in range(3):
        grams = (grams[:len(chars) - n] + chars[n:]) * np.uint64(0x9E3779B97F4A7C15)
        orders.append((grams >> np.uint64(50)).astype(np.int64))
    start = 0
    for end in ends.tolist():
        yield sum(np.bincount(order[start:max(start, end - n)], minlength=BUCKETS) for n, order in enumerate(orders))
        start = end


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped frequencies times IDF, scaled to unit length."""
    vector = np.log1p(counts) * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-12)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each bucket, over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(BUCKETS, np.int64)
        for batch in text_blocks(batches):
            for counts in bucket_counts(batch.column("text")):
                held += counts > 0
                total += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], total))],
                                         ["bucket", "n"])

    frequencies = np.zeros(BUCKETS + 1, np.int64)      # the total comes last
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        frequencies[row["bucket"]] = row["sum(n)"]
    return int(frequencies[-1]), frequencies[:-1]


def sample_documents(docs: DataFrame) -> list:
    """``lang`` and packed bucket counts of at most ``SAMPLE`` documents, in hash order.

    Every language gives the same number at most, so rare ones are learned too.
    """
    languages = docs.select("lang").distinct().count()
    chosen = docs.select("doc_id", "lang")
    # First within slices, so that no task sorts all documents of a common language.
    for keys in (["lang", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(SLICES))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = (chosen.select("doc_id", "lang").withColumn("nth", F.row_number().over(order))
                  .where(F.col("nth") <= max(1, SAMPLE // max(1, languages))))
    chosen = chosen.select("doc_id", "nth")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            rows = []
            for counts in bucket_counts(batch.column("text")):
                used = np.flatnonzero(counts)
                rows.append(np.stack([used, counts[used]]).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.binary())],
                                             ["doc_id", "lang", "counts"])

    found = (docs.join(chosen, "doc_id").select("doc_id", "lang", "text")
             .mapInArrow(features, "doc_id long, lang string, counts binary").collect())
    return sorted(found, key=lambda row: (row["doc_id"], row["lang"], row["counts"]))


def best_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature at which held-back documents are least surprising."""
    def surprise(temperature: float) -> float:
        chance = softmax(scores / temperature)[np.arange(len(truth)), truth]
        return float(-np.log(np.maximum(chance, 1e-12)).mean())
    return min(np.geomspace(0.02, 5, 60).tolist(), key=surprise) if len(truth) else 1.0


def fit(docs: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or language are left out."""
    ship_code_with_tasks()
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    total, held = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + held)) + 0.1       # a bucket that every text holds still counts a little
    rows = sample_documents(docs)
    languages = sorted({row["lang"] for row in rows})
    examples = []
    for row in rows:
        used, counts = np.frombuffer(row["counts"], "<i4").reshape(2, -1)
        values = tf_idf(counts, idf[used])
        examples.append(Example(used, values, np.array([lang == row["lang"] for lang in languages], float)))
    learned = [example for i, example in enumerate(examples) if i % 5]
    checked = [example for i, example in enumerate(examples) if not i % 5] if learned else []
    weights = train(learned or examples, BUCKETS, softmax, EPOCHS, ALPHA, L1, L2)
    scores = np.array([example.values @ weights[example.features] for example in checked])
    truth = np.array([example.target.argmax() for example in checked], np.int64)
    return Model(languages, idf, weights, best_temperature(scores, truth))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned.  Repeated rows are predicted each.
    """
    ship_code_with_tasks()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))     # workers need not know the class

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf, weights, temperature = shared.value
        for batch in text_blocks(batches):
            names, scores = [], []
            for counts, lettered in zip(bucket_counts(batch.column("text")), batch.column("lettered").to_pylist()):
                if not lettered or not languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = softmax(tf_idf(counts, idf) @ weights / temperature)
                names.append(languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered.alias("lettered"))
            .mapInArrow(judge, "doc_id long, lang_pred string, score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation, never for learning: one in three."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents, learned from the labelled ones outside the held-out part."""
    docs = read_table(spark, tables, "documents")
    found = predict(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred",
                        "score")
