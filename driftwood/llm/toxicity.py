"""Score documents for toxicity with a sparse linear model over hashed word n-grams.

Features are the distinct words, word pairs and skip-pairs (one word left out) of
a text.  The model is fitted on a bounded sample of labelled documents; the L1
penalty keeps the few n-grams that tell toxic text apart, and those weights go to
every task.  Scoring reads each whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.ftrl import Example, sigmoid, train
from driftwood.llm.words import find_words, ngram_hashes, text_blocks, word_hashes
from driftwood.session import read_table, ship_code_with_tasks

THRESHOLD = 0.3
FEATURES = 1 << 20
# Most labelled documents used per class: the bound on what is fitted on the driver.
SAMPLE_PER_CLASS = 5_000
EPOCHS, ALPHA, L1, L2 = 5, 1.0, 6.0, 0.1
# Everything in ASCII but letters and digits parts words, so "idiot!!" is "idiot".
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


class Model(NamedTuple):
    """Non-zero weights by hashed feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Sample(Sequence[Example]):
    """Documents to learn from: their feature numbers lie in one array, one after the other."""

    def __init__(self, rows: list[pa.Table]) -> None:
        packed = pa.chunked_array([chunk for table in rows for chunk in table.column("features").chunks], pa.binary())
        self.labels = np.concatenate([table.column("label").to_numpy() for table in rows]).astype(float)
        self.ends = np.cumsum(pc.binary_length(packed).to_numpy()) // 4
        self.features = np.empty(self.ends[-1] if len(packed) else 0, np.int32)
        for i, features in enumerate(packed):
            self.features[self.ends[i - 1] if i else 0:self.ends[i]] = np.frombuffer(features.as_buffer(), "<i4")

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, i: int) -> Example:
        at = np.append(self.features[self.ends[i - 1] if i else 0:self.ends[i]], FEATURES)      # the bias comes last
        return Example(at, np.ones(len(at)), self.labels[i:i + 1])


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of a block of texts: (text, feature) pairs by kind of n-gram."""
    words = find_words(texts, lower=True, separators=SEPARATORS)
    hashes, rows, mask = word_hashes(words), words.rows(), np.uint64(FEATURES - 1)
    yield rows, (hashes & mask).astype(np.int64)
    pairs, at = ngram_hashes(hashes, words.first, 2)
    yield rows[at], (pairs & mask).astype(np.int64)
    _, at = ngram_hashes(hashes, words.first, 3)
    ends = hashes[at] * np.uint64(3) + hashes[at + 2] * np.uint64(5)
    yield rows[at], (ends >> np.uint64(40) & mask).astype(np.int64)


def fit(labelled: DataFrame) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1) of at most ``SAMPLE_PER_CLASS`` rows per label.

    The sample is the first rows of each label in the order of a hash of ``doc_id``,
    so it is the same on every run.  The bias is set back to the label shares of all
    rows.  Rows without text are empty documents.  Without rows of both labels the
    model scores everything by its bias: 0.5 of no rows, else the share of label 1.
    """
    ship_code_with_tasks()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            kinds = list(text_features(batch.column("text")))
            pairs = np.unique(np.concatenate([rows * FEATURES + at for rows, at in kinds]))
            cuts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * FEATURES)
            found = (pairs % FEATURES).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["label", "features"])

    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    rows, ones, none = [], totals.get(1, 0), np.empty(0)
    if not ones or not totals.get(0):
        share = (ones + 0.5) / (sum(totals.values()) + 1)
        return Model(none.astype(np.int64), none, float(np.log(share / (1 - share))))
    for label in (0, 1):
        chosen = (labelled.where(F.col("label") == label).select("doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS).distinct())
        rows.append(labelled.where(F.col("label") == label).join(chosen, "doc_id", "left_semi")
                    .select("text", "label").mapInArrow(features, "label int, features binary").toArrow())
    sample = Sample(rows)
    del rows
    weights = train(sample, FEATURES + 1, sigmoid, EPOCHS, ALPHA, L1, L2)[:, 0]
    sampled = sample.labels.sum()
    shift = np.log(ones / totals[0]) - np.log(sampled / (len(sample) - sampled))
    kept = np.flatnonzero(weights[:-1])
    return Model(kept, weights[kept], float(weights[-1] + shift))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the bias's score."""
    ship_code_with_tasks()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, np.float32)
        table[model.features] = model.weights
        for batch in text_blocks(batches):
            found = [np.empty(0, np.int64)]
            for rows, at in text_features(batch.column("text")):
                telling = np.flatnonzero(table[at])
                found.append(rows[telling] * FEATURES + at[telling])
            pairs = np.unique(np.concatenate(found))
            sums = np.bincount(pairs // FEATURES, table[pairs % FEATURES], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(sums + model.bias))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation, never for learning: one in four."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents outside the held-out part.

    Null labels are left out; a document labelled twice counts as toxic if either
    label says so.
    """
    toxic = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    return fit(docs.select("doc_id", "text").join(toxic, "doc_id"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents; ``predicted`` is 1 from a score of 0.3."""
    docs = read_table(spark, tables, "documents")
    scores = score(docs, fit_on_labels(docs, read_table(spark, tables, "labels")))
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``docs`` without the documents that the model rejects; rows of a null ``doc_id`` stay."""
    model = fit_on_labels(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    rejected = score(docs, model).where(F.col("score") >= THRESHOLD).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
