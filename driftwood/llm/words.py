"""Words and word n-grams of whole Arrow text columns, found with numpy.

A word is a run of bytes without ASCII white space.  Functions here work on a
block of texts at once: one pass finds all words, one pass hashes them.  Hashes
are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
WHITE_SPACE = b" \t\n\v\f\r"
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
NGRAM_BASE = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of a block of texts: ``data[starts[i]:ends[i]]`` is word ``i``, and
    text ``r`` holds the words ``first[r]`` up to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a block holds about ``limit`` bytes of text.

    No row is cut: a text longer than the limit is a block of its own.  This keeps
    a task's memory bounded by its longest text, whatever the batch size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[ord("A"):ord("Z") + 1] += 32
        data = fold[data]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]     # neighbouring texts touch in the buffer
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one to one)."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(NGRAM_BASE)
    return hashes ^ (hashes >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the byte spans ``data[start:end]``, all at once, from prefix sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data))[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends)


def ngram_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words within one text.

    Returns the hashes and the index of each run's first word.
    """
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        grams *= np.uint64(NGRAM_BASE)
        grams += hashes[i:len(grams) + i]
    last = np.repeat(first[1:], np.diff(first))[:len(grams)]
    at = np.flatnonzero(np.arange(len(grams)) + n <= last)
    return mix(grams[at]), at
