"""Exact search against scoring and sorting everything."""

import math
import random

import pytest

from driftwood.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_search(rows, every):
    usable = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for q in (i for i in usable if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        result += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:5], 1)]
    return sorted(result)


def search(spark, rows, every):
    vectors = vector_search.usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7)).cache()
    return sorted(map(tuple, vector_search.top_scores(vectors, vectors.where(f"vec_id % {every} = 0")).collect()))


@pytest.mark.parametrize("block", [2048, 5])
def test_against_sorting_everything(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", block)
    dice = random.Random(1)
    rows = [(i, [struct_float(dice.gauss(0, 0.3)) for _ in range(8)], "x") for i in range(300)]
    rows += [(i, [0.5] * 8, None) for i in range(300, 420)]                 # one common vector: ties everywhere
    rows += [(500, None, None), (550, [None] * 8, None), (600, [float("nan")] + [0.0] * 7, None),
             (650, [float("-inf")] * 8, None), (700, [0.0] * 8, None), (751, [-3.5] * 8, None)]
    assert search(spark, rows, 10) == plain_search(rows, 10)


def struct_float(x):
    """The nearest 32-bit float, as the table stores it."""
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_few_or_no_candidates(spark):
    assert search(spark, [(0, [1.0], None), (1, [0.5], None), (2, [0.25], None)], 2) == \
        [(0, 1, 1, 256 * 128), (0, 2, 2, 256 * 64), (2, 1, 0, 64 * 256), (2, 2, 1, 64 * 128)]
    assert search(spark, [(0, [1.0], None)], 2) == []
    assert search(spark, [], 2) == []
