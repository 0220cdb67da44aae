"""Write a corpus as token ids in a compact binary format, and read it back.

A file holds blocks of whole documents in ascending ``doc_id`` order.  A block
ranks the ids it uses by frequency and stores ranks instead of ids, so that most
tokens fit one byte.  Ranks take one to four bytes; their lengths lie apart in
control bytes, two bits each, which lets numpy decode a whole block with table
lookups.  The block carries its own table from ranks to ids.

Blocks are rows of Parquet files written by Spark, so they land on any store
Spark can reach, and a task that is lost and repeated leaves no half file.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.words import text_blocks
from driftwood.llm.worker_state import kept
from driftwood.session import cut_lineage, read_table, ship_code_with_tasks, work_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BLOCK_TOKENS = 1 << 20
KNOWN_WORDS = 700_000
PUNCTUATION = ".,;:!?*#$%&"
BLOCK = ("part int, part_start long, doc_ids array<long>, lengths array<long>, ids_by_rank binary, "
         "control binary, data binary")
BYTES = np.arange(4)
# Byte lengths of the four ranks that a control byte describes.
RANK_LENGTHS = (np.arange(256)[:, None] >> 2 * BYTES & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Code ids as (ids by rank, control bytes, data bytes)."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.empty(len(counts), "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    ranks = ranks[ids]
    longer = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[BYTES <= longer[:, None]]
    fours = np.concatenate([longer, np.zeros(-len(longer) % 4, np.uint8)]).reshape(-1, 4)
    control = (fours << 2 * BYTES.astype(np.uint8)).sum(axis=1, dtype=np.uint8)
    return by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` coded."""
    lengths = RANK_LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    data = np.frombuffer(data, np.uint8)
    starts = np.cumsum(lengths) - lengths
    ranks = data[starts].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(lengths > i)
        ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ids_by_rank, "<u4")[ranks]


def word_encoder(tokenizer_file: str) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to their token ids as little-endian 32-bit integers.

    For lower-casing tokenizers that drop white space: a block's distinct words are coded
    one by one, and a word that was seen before needs no second look.  New words are coded
    in one call, closing punctuation apart from the letters before it, as the tokenizer
    parts them.  It does not where NFC or lower-casing turns the last letter into a letter
    and a mark, as the mark joins the punctuation; such words are coded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merges = Tokenizer(tokenizer.model)       # all that plain lower-case letters need
    known: dict[str, bytes] = {}
    parts: dict[str, bytes] = {"": b""}

    def split(word: str) -> tuple[str, str]:
        letters = word.rstrip(PUNCTUATION)
        if letters.isascii():
            if letters.isalpha():
                return letters.lower(), word[len(letters):]
            return (letters, word[len(letters):]) if letters and letters[-1].isalpha() else (word, "")
        if letters[-1].isalpha() and (letters[-1].isascii() or unicodedata.normalize("NFC", letters).lower()[-1].isalpha()):
            return letters, word[len(letters):]
        return word, ""

    def learn(words: list[str]) -> list[bytes]:
        letters, rests = zip(*map(split, words)) if words else ((), ())
        new = {part for part in chain(letters, set(rests)) if part not in parts}
        plain = [part for part in new if part.isascii() and part.isalpha() and part.islower()]
        other = list(new.difference(plain))
        for coder, texts in ((merges, plain), (tokenizer, other)):
            found = coder.encode_batch_fast(texts, add_special_tokens=False)
            parts.update(zip(texts, [array("I", code.ids).tobytes() for code in found]))
        coded = [parts[word] + parts[rest] if rest else parts[word] for word, rest in zip(letters, rests)]
        known.update(zip(words, coded))
        return coded

    def encode(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        block = words.flatten().dictionary_encode()
        distinct = block.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(known) > KNOWN_WORDS:
            known.clear()
            parts.clear()
            parts[""] = b""
        coded = [known.get(word) for word in distinct]
        unknown = [i for i, ids in enumerate(coded) if ids is None]
        for i, ids in zip(unknown, learn([distinct[i] for i in unknown])):
            coded[i] = ids
        offsets = pc.subtract(words.offsets, words.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(coded, pa.binary()).take(block.indices)), b"")

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` and write the ids under ``path``.

    ``end_id`` closes each document, so a null or empty text is that id alone.
    Repeated ``doc_id`` rows stay documents of their own, side by side; a null
    ``doc_id`` comes first.  An empty table writes no block.
    """
    ship_code_with_tasks()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = kept(f"word encoder {tokenizer_file}", lambda: word_encoder(tokenizer_file))
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, coded, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for ids in coded]
            packed = pack_ids(np.frombuffer(b"".join(coded), "<u4"))
            columns = [part, start, doc_ids, lengths, *packed]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, columns))], schema)

        for batch in text_blocks(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), to_ids(batch.column("text")).to_pylist()):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, doc_ids, coded, size = start + size, [], [], 0
        if coded:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids_by_rank", pa.binary()), ("control", pa.binary()),
                        ("data", pa.binary())])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    ship_code_with_tasks()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"])
                ids = unpack_ids(row["ids_by_rank"], row["control"], row["data"], int(lengths.sum())).tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["part_start"] + starts), pa.array(lengths),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["part", "doc_id", "in_part", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK).parquet(path)
    earlier = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = cut_lineage(sizes.groupBy(F.col("part").alias("of_part")).agg(F.sum("n").alias("n"))
                        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), spark, "parts")
    return (blocks.mapInArrow(decode, "part int, doc_id long, in_part long, n_tokens long, ids binary")
            .join(parts, F.col("part") == F.col("of_part"))
            .select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids"))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files and describe each document as read back."""
    path = work_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file)
    return (read_tokens(docs.sparkSession, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def tokenize_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token files of all documents: position, length and checksum of each as read back."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables, "documents"), os.path.join(folder, TOKENIZER))
