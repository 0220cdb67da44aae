"""Exact token counts of every prefix of a text, by dynamic programming.

A byte-level BPE tokenizer never joins characters across the start of a run of
white space, so a text falls into segments (white space and the word behind it)
that are coded on their own.  The count of a prefix is then the count at the last
segment boundary plus that of the segment's own prefix.  Counts of segments are
computed once and reused in every text; running sums give the count at every
boundary.  With that table, "how many tokens is this", "where does it reach the
limit" and "does this much still fit" need no new encoding of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.words import text_blocks
from driftwood.session import read_table, ship_code_with_tasks

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
KNOWN_SEGMENTS = 400_000
SHORT = 32
# White space as the tokenizer's split pattern has it.
SPACE = r" \t\n\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEGMENT = rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"


class PrefixCounter:
    """Token counts of prefixes under one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.segments = re.compile(SEGMENT).findall
        self.merges = Tokenizer(self.tokenizer.model)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.split_added = re.compile(f"({'|'.join(added)})" if added else "(?!)()").split
        self.known: dict[str, int] = {}

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def segment_counts(self, segments: list[str]) -> Iterator[int]:
        """Tokens of each segment; those not seen before are encoded together."""
        new = list(set(segments).difference(self.known))
        if new and len(self.known) > KNOWN_SEGMENTS:
            self.known = {}
            new = list(set(segments))
        if new:
            self.known.update(zip(new, self.encoded_lengths(new)))
        return map(self.known.__getitem__, segments)

    def at_boundaries(self, text: str) -> tuple[list[str], np.ndarray]:
        """The segments of ``text`` and the exact count at the end of each."""
        segments = self.segments(text)
        return segments, np.cumsum(np.fromiter(self.segment_counts(segments), np.int64, len(segments)))

    def within(self, segment: str) -> list[int]:
        """Exact counts of the segment's prefixes of 1, 2, ... characters."""
        if len(segment) <= SHORT:
            return self.encoded_lengths([segment[:i] for i in range(1, len(segment) + 1)])
        counts, base = [], 0
        parts = self.split_added(segment)
        for part, token in zip(parts[::2], [*parts[1::2], ""]):
            counts += [base + n for n in self.within_text(part)]
            if token:       # until its string is complete, an added token is ordinary text
                begun = self.encoded_lengths([part + token[:i] for i in range(1, len(token))])
                counts += [base + n for n in begun]
                base = (counts[-len(token)] if part else base) + 1
                counts.append(base)
        return counts

    def within_text(self, text: str) -> list[int]:
        """As ``within``, for text free of added tokens: piece by piece of the split pattern."""
        counts, base = [], 0
        for coded, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            piece = text[start:end]
            if len(piece) <= SHORT:
                own = self.encoded_lengths([piece[:i] for i in range(1, len(piece) + 1)])
            else:
                by_byte = self.merge_counts(coded)
                own = [by_byte[n] for n in np.cumsum([len(char.encode()) for char in piece]).tolist()]
            counts += [base + n for n in own]
            base = counts[-1]
        return counts

    def merge_counts(self, coded: str) -> list[int]:
        """Counts at every byte of one piece (a character per byte), from shorter prefixes.

        The last token of a prefix is the one that stays a token of its own behind the
        last token of what precedes it; the count is one more than there.
        """
        counts, lasts = [0], [""]
        stays: dict[tuple[str, str], bool] = {}
        for end in range(1, len(coded) + 1):
            for start in range(max(0, end - self.longest), end):
                token = coded[start:end]
                if token not in self.vocabulary:
                    continue
                pair = lasts[start], token
                if pair not in stays:
                    stays[pair] = self.merges.encode(pair[0] + token).tokens == [t for t in pair if t]
                if stays[pair]:
                    counts.append(counts[start] + 1)
                    lasts.append(token)
                    break
        return counts

    def at_every_prefix(self, text: str) -> list[int]:
        """Exact counts of all prefixes, from the empty one to the whole text."""
        segments, ends = self.at_boundaries(text)
        starts = [0, *ends.tolist()]
        return [0] + [start + n for start, segment in zip(starts, segments) for n in self.within(segment)]

    def longest_prefix(self, segments: list[str], ends: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix of at most ``limit`` tokens."""
        if not len(ends) or ends[-1] <= limit:
            return sum(map(len, segments))
        last = int(np.searchsorted(ends, limit))      # the limit is reached in or right behind this segment
        if ends[last] == limit:
            last += 1
        before = int(ends[last - 1]) if last else 0
        fits = 0
        if before < limit:
            reach = segments[last][:(limit - before) * self.longest]       # no token is longer
            fits = max((i for i, n in enumerate(self.within(reach), 1) if before + n <= limit), default=0)
        return sum(map(len, segments[:last])) + fits


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """Token count of every text, and how much of it fits ``limit`` tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (as the tokenizers library
    counts, without added special tokens; their strings inside a text count as the
    library's default has it), ``over_limit`` and ``fitting_chars``, the length of
    the longest prefix of at most ``limit`` tokens.  A null text is empty.  Repeated
    rows are counted each; other columns are not read.
    """
    ship_code_with_tasks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_file)
        for batch in text_blocks(batches):
            tokens, fitting = [], []
            for text in batch.column("text").to_pylist():
                segments, ends = counter.at_boundaries(text or "")
                tokens.append(int(ends[-1]) if len(ends) else 0)
                fitting.append(counter.longest_prefix(segments, ends, limit))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"))


def count_document_tokens(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables, "documents"), os.path.join(folder, TOKENIZER))
