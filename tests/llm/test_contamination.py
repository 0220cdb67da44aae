"""Benchmark leaks: exact, edited and partial copies are found, clean documents are not."""

import random

import numpy as np
import pytest

from driftwood.llm import contamination

DICE = random.Random(21)
WORDS = ["".join(DICE.choice("aeioubcdrst") for _ in range(DICE.randint(2, 7))) for _ in range(2500)]


def some_words(n):
    return [DICE.choice(WORDS[:40] if DICE.random() < 0.4 else WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def items():
    return [some_words(n) for n in (25, 40, 12, 60, 3)]


@pytest.fixture(scope="module")
def benchmark(spark, items):
    rows = [(i, " ".join(words).capitalize() + ".") for i, words in enumerate(items)]
    rows += [(90, None), (91, ""), (92, "two words"), (0, rows[0][1])]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_copies_are_found_and_clean_documents_are_not(documents, benchmark, items):
    rows, leaked = [], set()
    for i in range(300):
        words = some_words(DICE.randint(1, 300))
        if i % 5 == 0:
            item = DICE.randrange(4)
            copy = list(items[item])
            for _ in range(len(copy) // 8 if i % 2 else 0):
                copy[DICE.randrange(len(copy))] = "edited"
            at = DICE.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in copy]
            leaked.add((i, item))
        rows.append((i, "\n".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "word " * 100_000), (1003, "!"), (5, rows[5][1])]
    docs = documents(rows).selectExpr("*", "1 AS start", "2 AS item_id").repartition(4)
    found = contamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == leaked
    assert len(found) == len(leaked)
    kept = contamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in leaked}


def test_copies_with_many_replaced_words_are_found(documents, benchmark, items):
    dice, rows, leaked = random.Random(8), [], set()
    for i in range(240):
        words = some_words(dice.randint(30, 300))
        if i % 4 == 0:
            item = dice.choice([0, 1, 3])
            copy = list(items[item])
            for at in dice.sample(range(len(copy)), int(len(copy) * dice.choice([0.25, 0.3]))):
                copy[at] = dice.choice(WORDS)
            at = dice.randint(0, len(words))
            words[at:at] = copy
            leaked.add((i, item))
        rows.append((i, " ".join(words)))
    found = contamination.find_leaks(documents(rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == leaked


def test_alignment_against_a_plain_table():
    dice = np.random.default_rng(3)
    for _ in range(60):
        item, passage = dice.integers(0, 5, dice.integers(1, 12)), dice.integers(0, 5, dice.integers(0, 20))
        table = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert contamination.alignment(item, passage) == table.max() / len(item)


def test_empty_tables(documents, benchmark):
    assert contamination.find_leaks(documents([]), benchmark).count() == 0
    assert contamination.find_leaks(documents([(1, "some text of words")]), benchmark.limit(0)).count() == 0


def test_short_items(spark, documents):
    """Copies of short items are found with three words in ten replaced, three shared words are not enough."""
    dice, rows, leaked, items = random.Random(12), [], set(), {}
    for item in range(110):
        n = 5 + item % 11
        items[item] = dice.sample(WORDS[100:], n)
        before, after = some_words(dice.randint(0, 60)), some_words(dice.randint(0, 60))
        if item % 2:
            copy = list(items[item])
            for at in dice.sample(range(n), int(0.3 * n)):
                copy[at] = f"other{at}"
            if any(not word.startswith("other") for word in copy) and longest_run(copy) >= 3:
                leaked.add((item, item))
        else:
            at = dice.randint(0, n - 3)
            copy = items[item][at:at + 3]
        rows.append((item, " ".join(before + copy + after)))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(documents(rows), benchmark).collect()}
    assert len(leaked) > 30 and found == leaked


def longest_run(words):
    """Most words in a row that were not replaced; a seed takes three."""
    return max(len(run.split()) for run in " ".join("|" if word.startswith("other") else word for word in words).split("|"))
