"""Toxicity scores: held-out accuracy on made-up insults, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from driftwood.llm import toxicity

# Made-up insults for the tests.
INSULTS = ["blockhead", "nitwit", "dunce"]


@pytest.fixture(scope="module")
def corpus():
    """Texts of invented words; toxic ones hold two of the insults somewhere."""
    dice = random.Random(8)
    words = ["".join(dice.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [dice.choice(words) for _ in range(dice.randint(5, 80))]
        toxic = i % 5 == 0
        for insult in dice.sample(INSULTS, 2) if toxic else []:
            text.insert(dice.randint(0, len(text)), dice.choice([insult, insult.upper() + "!!", insult.title() + "."]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_documents(spark, documents, corpus):
    docs = documents([(i, text) for i, text, _ in corpus])
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in corpus], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    assert len(model.features) < 500
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model)
              .where(toxicity.held_out(F.col("doc_id"))).collect()}
    assert len(scores) > 100
    wrong = [i for i, _, toxic in corpus if i in scores and (scores[i] >= toxicity.THRESHOLD) != toxic]
    assert len(wrong) <= 0.03 * len(scores)


def test_features_count_once_and_cross_no_text():
    twice, once, other = ["bad word bad word", "bad word bad", "x"], ["bad word bad"], ["x"]
    def pairs(texts):
        return {(int(r), int(f)) for rows, found in toxicity.text_features(toxicity.pa.array(texts))
                for r, f in zip(rows, found)}
    alone = {(i, f) for i, text in enumerate(twice) for _, f in pairs([text])}
    assert pairs(twice) == alone


def test_odd_rows(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, None), (2, ""), (2, ""), (3, "word " * 200_000), (None, "a")]).selectExpr("*", "0 AS score")
    model = toxicity.fit_on_labels(docs, empty)
    got = toxicity.score(docs, model).collect()
    assert len(got) == 5 and all(r["score"] == pytest.approx(0.5) for r in got)
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (3, 0), (2, 0)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit_on_labels(docs, labels)).count() == 5
    assert toxicity.score(documents([]), model).count() == 0
