"""Remove passages that other documents already hold, with repeated-phrase automata.

A window is a run of 13 words.  The first document that holds it keeps it; in later
documents all words it covers are removed.

1. Recurring passages are confirmed: every window of every text is hashed, windows
   meet by hash, and those of more than one document are reported to the groups of
   documents that need them.  A window that many documents share is first settled
   among the documents of one block, so a common passage does not crowd one task.
2. Each group of documents compiles its passages into Aho-Corasick automata of
   bounded size, over an alphabet in which every word is one letter.
3. All documents of the group stream through the automata, which locate every
   occurrence.

Windows and groups are spread by hash over a multiple of the session's shuffle
partitions, so that setting bounds what one task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.packed_rows import pack_by_key, unpack
from driftwood.llm.words import Words, find_words, mix, ngram_hashes, text_blocks, word_hashes
from driftwood.session import read_table, ship_code_with_tasks

SPAN = 13
# Phrases per automaton.  Their words fit the letters that a string can hold.
PHRASES = 80_000
SHARDS_PER_PARTITION = 2
GROUPS_PER_PARTITION = 3
# Bytes of a window's hash that are sent; the rest follows from its shard.
SENT = 7


def _hashed_windows(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, and hash, first word and text of each window."""
    words = find_words(texts)
    windows, at = ngram_hashes(word_hashes(words), words.first, SPAN)
    return words, windows, at, words.rows()[at]


def _shortened(windows: np.ndarray) -> np.ndarray:
    """Hashes without their highest byte, as rows of bytes."""
    return np.ascontiguousarray(windows).view(np.uint8).reshape(-1, 8)[:, :SENT]


def _restored(table: pa.Table) -> np.ndarray:
    sent = unpack(table, "windows", "u1").reshape(-1, SENT)
    windows = np.zeros((len(sent), 8), np.uint8)
    windows[:, :SENT] = sent
    return windows.view("<u8").ravel()


def group_of(docs: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document, as ``group_column`` has it."""
    return (docs ^ (docs >> 20)) % groups


def group_column(doc_id: str, groups: int) -> Column:
    return F.pmod(F.col(doc_id).bitwiseXOR(F.shiftright(doc_id, 20)), F.lit(groups)).cast("int")


def _first_of_equal(windows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each window the least of ``firsts`` among equal windows."""
    order = np.lexsort((firsts, windows))
    starts = np.ones(len(order), bool)
    starts[1:] = windows[order][1:] != windows[order][:-1]
    least = np.empty_like(firsts)
    least[order] = firsts[order][np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))]
    return least


def _windows(shards: int):
    """All windows of a block with their document and the block's first document that
    holds them.  Windows already known to recur need not meet others by hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            _, windows, _, rows = _hashed_windows(batch.column("text"))
            docs = batch.column("doc_id").to_numpy()[rows]
            firsts = _first_of_equal(windows, docs)
            by_hash = ((windows >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            shard = np.where(docs > firsts, group_of(docs, shards), by_hash)
            order = np.argsort(shard, kind="stable")
            yield pack_by_key(shard[order], "shard", {"windows": _shortened(windows[order]), "docs": docs[order],
                                                      "firsts": firsts[order]})
    return find


def _confirm(groups: int):
    """Windows that a smaller document holds too, sent to the group of the later document."""
    def confirm(found: pa.Table) -> pa.Table:
        windows, docs, firsts = _restored(found), unpack(found, "docs", "<i8"), unpack(found, "firsts", "<i8")
        firsts = _first_of_equal(windows, firsts)
        later = np.flatnonzero(docs > firsts)
        group = group_of(docs[later], groups)
        order = np.lexsort((docs[later], group))
        later = later[order]
        return pa.Table.from_batches([pack_by_key(group[order], "group", {
            "windows": _shortened(windows[later]), "docs": docs[later], "firsts": firsts[later]})])
    return confirm


def covering(starts: np.ndarray) -> np.ndarray:
    """Indices of few of the ascending ``starts`` whose windows cover the same words as all."""
    kept, reach = [], -1
    for i, start in enumerate(starts.tolist()):
        following = starts[i + 1] if i + 1 < len(starts) else None
        if following is None or following > reach:
            kept.append(i)
            reach = start + SPAN
    return np.array(kept, np.int64)


class Phrases:
    """Recurring windows compiled into one automaton; each knows the first document that holds it."""

    def __init__(self):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.letters: dict[bytes, str] = {}

    def add(self, words: list[bytes], first: int) -> None:
        phrase = "".join([self.letters.setdefault(word, chr(len(self.letters) + 1)) for word in words])
        self.automaton.add_word(phrase, min(first, self.automaton.get(phrase, first)))

    def occurrences(self, words: list[bytes], doc_id: int) -> list[int]:
        """Where phrases start that a document before ``doc_id`` holds."""
        letter = self.letters.get
        text = "".join([letter(word, "\0") for word in words])
        return [end - SPAN + 1 for end, first in self.automaton.iter(text) if first < doc_id]


def covered(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Which words the windows at ``starts`` cover."""
    edges = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + SPAN, minlength=n_words + 1)
    return edges[:n_words].cumsum() > 0


def _automata(docs: pa.Table, passages: pa.Table) -> Iterator[Phrases]:
    """Compile a group's passages, cut from the documents that repeat them.

    Of the windows that a document repeats, those are compiled that cover all of them.
    """
    if not passages.num_rows:
        return
    pair = lambda windows, ids: mix(windows << np.uint64(8) ^ mix(ids.astype(np.uint64)))
    repeated = pair(_restored(passages), unpack(passages, "docs", "<i8"))
    firsts = unpack(passages, "firsts", "<i8")
    order = np.lexsort((firsts, repeated))
    repeated, firsts = repeated[order], firsts[order]
    phrases = Phrases()
    for batch in text_blocks(docs.to_batches()):
        words, windows, at, rows = _hashed_windows(batch.column("text"))
        found = pair(windows, batch.column("doc_id").to_numpy()[rows])
        place = np.minimum(np.searchsorted(repeated, found), len(repeated) - 1)
        hit = np.flatnonzero(repeated[place] == found)
        hit = hit[covering(at[hit])]
        for start, first in zip(at[hit].tolist(), firsts[place[hit]].tolist()):
            phrases.add([words.data[a:b].tobytes() for a, b in zip(words.starts[start:start + SPAN].tolist(),
                                                                   words.ends[start:start + SPAN].tolist())], first)
            if len(phrases.automaton) == PHRASES:
                phrases.automaton.make_automaton()
                yield phrases
                phrases = Phrases()
    if len(phrases.automaton):
        phrases.automaton.make_automaton()
        yield phrases


def _remove(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """Stream a group's documents through its automata and drop the words they cover."""
    ids = docs.column("doc_id").to_pylist()
    starts: list[list[int]] = [[] for _ in ids]
    texts = [(text or "").encode() for text in docs.column("text").to_pylist()]
    for phrases in _automata(docs, passages):
        for found, doc_id, text in zip(starts, ids, texts):
            found += phrases.occurrences(text.split(), doc_id)
    n_words, kept = [], []
    for text, found in zip(texts, starts):
        words = text.split()
        n_words.append(len(words))
        if found:
            gone = covered(np.array(found, np.int64), len(words)).tolist()
            words = [word for word, removed in zip(words, gone) if not removed]
        kept.append((n_words[-1] - len(words), b" ".join(words)))
    removed, texts = zip(*kept) if kept else ((), ())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window that also starts in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces.  Windows are judged on the input, not on what is left.
    Null and empty texts have no words; texts below 13 words lose none.  Rows that
    repeat a ``doc_id`` keep what only they share, as no smaller document holds it.
    Rows without a ``doc_id`` are left out.
    """
    ship_code_with_tasks()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = partitions * GROUPS_PER_PARTITION | 1          # odd, so that evenly spaced ids spread
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = "windows binary, docs binary, firsts binary"
    passages = (docs.mapInArrow(_windows(partitions * SHARDS_PER_PARTITION), f"shard int, {packed}")
                .groupBy("shard").applyInArrow(_confirm(groups), f"group int, {packed}"))
    return (docs.withColumn("group", group_column("doc_id", groups)).groupBy("group")
            .cogroup(passages.groupBy("group"))
            .applyInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string"))


def deduplicate_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Size and checksum of every document after its repeated passages are removed."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
