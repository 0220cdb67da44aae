"""Find benchmark items inside a corpus, also where they were edited or paraphrased.

Runs of three words that are rare in the corpus serve as seeds: they join passages of
the corpus to benchmark items.  A local alignment (Smith-Waterman, over words) then
scores how much of the item the passage holds, with changed, added and missing words
counted against it.

Word frequencies come from all documents, in a table of fixed size.  Which runs of
words can be seeds is sent to the tasks as a bit table of fixed size too; what passes
it is joined with the true seeds, so a large benchmark costs no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.words import find_words, ngram_hashes, text_blocks, word_hashes
from driftwood.session import cut_lineage, read_table, ship_code_with_tasks

SEED = 3
# How unlikely a seed's words must be together, in bits; an item's rarest seeds always count.
RARE_BITS, RAREST = 28, 3
WORD_BUCKETS = 1 << 18
SEED_BITS = 1 << 24
# Words of context kept on both sides of the seeds of a passage.
CONTEXT = 200
# Share of an item that an alignment must reach to count as a leak: copies with three
# words in ten replaced reach 0.36, passages that share a seed by chance 0.33.
SIMILAR = 0.35
# In short items a few equal words reach that share by chance.  An alignment must also
# score this many words (all but one, if the item has fewer), or this share of a short
# item's words must stand in the passage at their distances from each other.
SCORED, IN_PLACE, SHORT = 5, 0.65, 14
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def plain_words(texts: pa.Array):
    """Lower-case words without punctuation, and their hashes."""
    words = find_words(texts, lower=True, separators=SEPARATORS)
    return words, word_hashes(words)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_BUCKETS, np.int64)
        for batch in text_blocks(batches):
            total += np.bincount((plain_words(batch.column("text"))[1] % np.uint64(WORD_BUCKETS)).astype(np.int64),
                                 minlength=WORD_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(WORD_BUCKETS, np.int64)
    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for part in sums.toArrow().to_batches():
        counts[part.column("bucket").to_numpy()] = part.column("n").to_numpy()
    return counts


def benchmark_seeds(benchmark: DataFrame, counts: np.ndarray) -> DataFrame:
    """``seed`` and ``item_id`` of every rare run of three words, and each item's rarest."""
    rarity = -np.log2((counts + 1) / (counts.sum() + WORD_BUCKETS))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words, hashes = plain_words(batch.column("text"))
            seeds, at = ngram_hashes(hashes, words.first, SEED)
            bits = rarity[(hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)]
            bits = bits[at] + bits[at + 1] + bits[at + 2]
            items = words.rows()[at]
            order = np.lexsort((-bits, items))
            place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
            kept = order[(bits[order] >= RARE_BITS) | (place < RAREST)]
            yield pa.RecordBatch.from_arrays([pa.array(seeds[kept].view(np.int64)),
                                              batch.column("item_id").take(pa.array(items[kept]))], ["seed", "item_id"])

    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        find, "seed long, item_id long").distinct()


def seed_table(seeds: DataFrame) -> np.ndarray:
    """One bit per hash of a seed; its size is fixed."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(SEED_BITS, bool)
        for batch in batches:
            bits[batch.column("seed").to_numpy().view(np.uint64) % np.uint64(SEED_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(np.packbits(bits))), pa.array(
            np.packbits(bits)[np.packbits(bits) > 0].astype(np.int32))], ["byte", "bits"])

    table = np.zeros(SEED_BITS // 8, np.uint8)
    merged = seeds.select("seed").mapInArrow(mark, "byte long, bits int").groupBy("byte").agg(F.bit_or("bits").alias("bits"))
    for part in merged.toArrow().to_batches():
        table[part.column("byte").to_numpy()] = part.column("bits").to_numpy()
    return table


def find_passages(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Passages around possible seeds: ``doc_id``, ``start`` (word), ``seeds`` and ``passage``.

    Seeds closer than the context share a passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).astype(bool)
        for batch in text_blocks(batches):
            words, hashes = plain_words(batch.column("text"))
            seeds, at = ngram_hashes(hashes, words.first, SEED)
            hit = marked[seeds % np.uint64(SEED_BITS)]
            seeds, at = seeds[hit].view(np.int64), at[hit]
            rows = words.rows()[at]
            new = np.ones(len(at), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (at[1:] - at[:-1] > CONTEXT)
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(at))[:len(begins)]
            texts, starts = [], []
            for a, b in zip(begins.tolist(), ends.tolist()):
                first = max(int(words.first[rows[a]]), int(at[a]) - CONTEXT)
                last = min(int(words.first[rows[a] + 1]), int(at[b - 1]) + SEED + CONTEXT)
                texts.append(b" ".join(words.data[s:e].tobytes() for s, e in
                                       zip(words.starts[first:last].tolist(), words.ends[first:last].tolist())).decode())
                starts.append(first - int(words.first[rows[a]]))
            found = pa.ListArray.from_arrays(pa.array(np.append(begins, len(at)), pa.int32()), pa.array(seeds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[begins])), pa.array(starts, pa.int64()), found,
                 pa.array(texts, pa.string())], ["doc_id", "start", "seeds", "passage"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(find, "doc_id long, start long, seeds array<long>, passage string"))


def in_place(item: np.ndarray, passage: np.ndarray) -> float:
    """The largest share of the item's words that the passage holds at the same distances."""
    margin = np.zeros(len(item) - 1, passage.dtype)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([margin, passage, margin]), len(item))
    return float((windows == item).sum(axis=1).max() / len(item))


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences: 1 for each equal word, -1 for each
    changed, added or missing one; as a share of the item's words."""
    best, slope = 0, np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        now = np.maximum(row - 1, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(now + slope) - slope
        best = max(best, int(row.max()))
    return best / max(1, len(item))


def similarity(item: np.ndarray, passage: np.ndarray) -> float:
    """How much of an item a passage holds, as a share of its words; 0 for chance matches."""
    aligned = alignment(item, passage)
    if round(aligned * len(item)) >= min(len(item) - 1, SCORED):
        return aligned
    placed = in_place(item, passage) if 0 < len(item) <= SHORT else 0.0
    return placed if placed >= IN_PLACE else 0.0


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [similarity(plain_words(pa.array([item]))[1], plain_words(pa.array([passage]))[1])
                  for item, passage in zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), batch.column("start"),
                                          pa.array(scores, pa.float64())], ["doc_id", "item_id", "start", "similarity"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` for each benchmark item that a document holds.

    ``similarity`` is the share of the item that its best passage reaches, 0.35 at least.
    Case and punctuation don't matter.  Null and empty texts match nothing, nor do items
    below three words.  Of items up to 14 words, copies with three words in ten replaced
    are found, and passages that only share three words in a row are not.  Repeated rows count as one.  Empty tables give an empty result.
    """
    ship_code_with_tasks()
    spark = docs.sparkSession
    seeds = cut_lineage(benchmark_seeds(benchmark, word_frequencies(docs)), spark, "seeds")
    passages = cut_lineage(find_passages(docs, seed_table(seeds)), spark, "passages")
    pairs = (passages.select("doc_id", "start", F.explode("seeds").alias("seed")).distinct()
             .join(seeds, "seed").select("doc_id", "start", "item_id").distinct())
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item"))
    return (pairs.join(passages.select("doc_id", "start", "passage"), ["doc_id", "start"]).join(items, "item_id")
            .mapInArrow(_score, "doc_id long, item_id long, start long, similarity double")
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
            .where(F.col("similarity") >= SIMILAR))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
