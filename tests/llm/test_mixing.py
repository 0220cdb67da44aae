"""Source mixing against a plain water-filling loop and the promised sampling bounds."""

import random
import re

import pytest

from driftwood.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), epochs=3) -> dict:
    """Cap, share the excess by weight, repeat; on a dict of source sizes."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(epochs * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > epochs * sizes[s]}
        if not above:
            return {s: epochs * sizes[s] if s in capped else share[s] for s in order}
        capped |= above


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(3)
    share = {"a": 3, "b": 40, "c": 200, "d": 30, None: 7, "": 2, "é": 60}
    return [(i, " \n".join("w" * dice.randint(1, 9) for _ in range(dice.randint(0, 60))), "en", source)
            for i, source in enumerate(s for s, n in share.items() for _ in range(n))]


def test_targets_and_taken_words(documents, rows):
    got = mixing.plan_mix(mixing.document_sizes(documents(rows))).collect()
    sizes, taken = {}, {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text))
    want = plain_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1


def test_mixed_corpus_holds_whole_documents(documents, rows):
    docs = documents(rows).selectExpr("*", "'x' AS taken", "1 AS times")   # extra columns named like the plan's
    plan = {r["doc_id"]: r for r in mixing.plan_mix(mixing.document_sizes(docs)).collect()}
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    given = {r["doc_id"]: tuple(r) for r in docs.collect()}
    times = dict.fromkeys(given, 0)
    for r in mixed.collect():
        assert tuple(r) == given[r["doc_id"]]
        times[r["doc_id"]] += 1
    in_part = [r["source"] for r in plan.values() if r["size"] and r["taken"] % r["size"]]
    assert in_part and len(in_part) == len(set(in_part))                    # one document of a source at most
    for doc_id, r in plan.items():
        assert abs(times[doc_id] * r["size"] - r["taken"]) <= r["size"] / 2
        if r["size"] and r["taken"] % r["size"] == 0:
            assert times[doc_id] == r["taken"] // r["size"]


def test_rows_without_id_are_passed_on(documents, rows):
    unnamed = [(None, "one  two", "en", "a"), (None, None, "en", "b")]
    mixed = [tuple(r) for r in mixing.apply_mix(documents(rows + unnamed)).collect()]
    assert sorted(str(r[1]) for r in mixed if r[0] is None) == ["None", "one  two"]
    assert sorted(r for r in mixed if r[0] is not None and r[3] is not None) == \
        sorted(tuple(r) for r in mixing.apply_mix(documents(rows)).where("source IS NOT NULL").collect())


def test_small_buckets_give_the_same_totals(documents, rows, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_BUCKET", 7)
    got = mixing.plan_mix(mixing.document_sizes(documents(rows))).groupBy("source", "target").sum("taken").collect()
    assert all(abs(r["sum(taken)"] - r["target"]) <= 1 for r in got)


def test_reruns_agree(documents, rows):
    docs = documents(rows)
    first, again = (mixing.plan_mix(mixing.document_sizes(d)) for d in (docs, docs.repartition(5)))
    assert sorted(map(tuple, first.select("doc_id", "taken").collect())) == \
        sorted(map(tuple, again.select("doc_id", "taken").collect()))


def test_nulls_repeats_long_and_empty(documents):
    assert mixing.plan_mix(mixing.document_sizes(documents([]))).count() == 0
    assert mixing.apply_mix(documents([(1, None), (2, " \t")])).count() == 0
    long = "word " * 300_000
    got = mixing.plan_mix(mixing.document_sizes(documents([(1, long), (1, long), (2, None), (3, "a b")])))
    assert sorted((r["doc_id"], r["size"], r["taken"]) for r in got.collect()) == \
        [(1, 300_000, 300_000), (1, 300_000, 300_000), (2, 0, 0), (3, 2, 2)]
    assert mixing.apply_mix(documents([(1, long, "en", "a"), (2, "b " * 50_000, "en", "b")])).count() >= 2
