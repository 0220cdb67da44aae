"""Near-duplicate groups against comparing every pair of sets."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from driftwood.llm import similar_sets
from driftwood.llm.components import connected_components


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = {i: plain_set(text) for i, text in texts.items()}
    parent = {i: i for i in texts}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted((i, len(sets[i]), root(i)) for i in texts)


def edited(text, dice, edits):
    words = text.split()
    for _ in range(edits):
        at = dice.randrange(len(words))
        words[at:at + 1] = dice.choice([[], ["new%d" % dice.randrange(99)], [words[at], "more"]])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Families of near copies around the limit, short texts, and a boilerplate line in many."""
    dice = random.Random(12)
    words = ["w%d" % i for i in range(3000)]
    result, line = {}, "this line stands below very many otherwise unlike texts here"
    ids = iter(dice.sample(range(5000), 1000))
    for _ in range(25):
        base = " ".join(dice.choice(words) for _ in range(dice.choice([4, 6, 12, 30, 90, 250])))
        for _ in range(dice.randint(1, 9)):
            result[next(ids)] = edited(base, dice, dice.randint(0, max(1, len(base.split()) // 25)))
    for _ in range(120):
        result[next(ids)] = " ".join(dice.choice(words) for _ in range(dice.randint(3, 12))) + "\n" + line
    chain = [dice.choice(words) for _ in range(60)]
    for step in range(12):                       # each links with the next, the ends do not
        result[next(ids)] = " ".join(chain[step * 2:step * 2 + 36])
    result |= {6000: None, 6001: "", 6002: " \t", 6003: "One", 6004: "one", 6005: "a b", 6006: "a b c d", 6007: "A\nb c D",
               6008: "x " * 50_000, 6009: "x x x x x"}
    return result


def test_against_all_pairs(documents, texts):
    docs = documents(list(texts.items())).selectExpr("*", "1 AS size", "2 AS node").repartition(6)
    got = sorted(map(tuple, similar_sets.similar_documents(docs).collect()))
    assert got == plain_groups(texts)


def test_components_renewed_between_comparisons(documents, texts, monkeypatch):
    monkeypatch.setattr(similar_sets, "MANY_LINKS", 1)
    got = sorted(map(tuple, similar_sets.similar_documents(documents(list(texts.items()))).collect()))
    assert got == plain_groups(texts)


def test_few_steps_for_a_large_group_of_unlike_texts(documents, monkeypatch):
    """Texts that share a long passage but are not alike stay one open group to the end."""
    passage = " ".join("p%d" % i for i in range(60))
    texts = {i: passage + " " + " ".join("t%d-%d" % (i, j) for j in range(30)) for i in range(150)}
    steps, plain = [], similar_sets.linked
    monkeypatch.setattr(similar_sets, "linked", lambda *args: steps.append(1) or plain(*args))
    got = sorted(map(tuple, similar_sets.similar_documents(documents(list(texts.items()))).collect()))
    assert got == [(i, 86, i) for i in texts]
    assert len(steps) <= 4


def test_every_link_shares_a_signature():
    """Sets as different as a link allows, for all small sizes and some large ones."""
    dice = np.random.default_rng(4)
    for size in [*range(1, 60), 100, 333, 1000]:
        for other in {size, size * 4 // 5, -(-size * 4 // 5), size - 1} - {0}:
            common = -(-4 * (size + other) // 9)
            if common > min(size, other):
                continue
            pool = dice.integers(0, 1 << 63, size + other - common).astype(np.uint64)
            sets = np.concatenate([pool[:size], pool[size - common:]])
            for widespread in (pool[:0], np.sort(pool[size - common:size]), np.sort(pool[::2]), np.sort(pool[::7])):
                found, owners = similar_sets.set_signatures(sets, np.array([0, size, size + other]), widespread)
                assert set(found[owners == 0]) & set(found[owners == 1]), (size, other)


def test_one_of_each_group_stays(documents, texts):
    docs = documents(list(texts.items()))
    kept = similar_sets.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({group for _, _, group in plain_groups(texts)})


def test_rows_without_id_stay_and_equal_rows_stay_once(documents):
    rows = [(1, "a b"), (1, "a b"), (2, "A b"), (3, "c"), (3, "d"), (None, "a b"), (None, "a b"), (None, None)]
    kept = similar_sets.keep_one_of_each_group(documents(rows)).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in kept) == \
        [("1", "a b"), ("3", "c"), ("3", "d"), ("None", "None"), ("None", "a b")]


def test_repeated_ids_and_empty_table(documents):
    got = similar_sets.similar_documents(documents([(1, "a b"), (1, "a b"), (1, "c"), (0, "A b")])).collect()
    assert len(got) == 4
    assert similar_sets.similar_documents(documents([])).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (105, 101), (7, 7), (300, 200), (200, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 105: 100, 200: 200, 300: 200}


def test_sketches_never_differ_more_than_sets():
    dice = np.random.default_rng(8)
    for _ in range(100):
        a, b = (np.unique(dice.integers(0, 3000, dice.integers(0, 900)).astype(np.uint64)) for _ in range(2))
        rows = similar_sets.sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        assert np.bitwise_count((rows[0] ^ rows[1]).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_memory_does_not_grow_with_the_batch():
    """Sets and signatures of 6 MB of text take a bounded amount of memory."""
    text = " ".join("w%d" % i for i in range(3000))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(350), "text": [f"{i} {text}" for i in range(350)]})
    for step in (similar_sets._signatures(8, np.empty(0, np.uint64)), similar_sets._sets):
        tracemalloc.start()
        rows = sum(part.num_rows for part in step(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows and peak < 50_000_000
