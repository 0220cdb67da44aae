"""The audit of filters against applying them in every order, one document at a time."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from driftwood.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def plain_audit(rows, labels):
    """Apply the five filters step by step; ``rows`` are (doc_id, text, lang)."""
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any(other == text and i < doc_id for i, other in texts)}.items() if failed}

    texts = [(i, text or "") for i, text, _ in rows]
    found = {}
    for part in {lang or "" for _, _, lang in rows}:
        docs = [(i, fails(i, text or "")) for i, text, lang in rows if (lang or "") == part]
        removals = {name: 0 for name in "ABCDE"}
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in doc[1]]
                left = [doc for doc in left if name not in doc[1]]
                removals[name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(name in failed for _, failed in docs) - len(gone),
                    sum(failed == {name} for _, failed in docs),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
        for (of, order, step), row in found.items():
            if of == part:
                row.append(removals[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


def run(docs, labels):
    filters = filter_audit.text_filters(F.col("text"))
    result = filter_audit.audit(filter_audit.failures(docs, labels, filters), "ABCDE")
    return {tuple(row)[:3]: tuple(row)[3:] for row in result.collect()}


def test_against_applying_filters_in_order(spark, documents):
    dice = random.Random(4)
    pieces = ["word", "Word", "OTHER", "#tag", "é", "a|b", "\x0b"] + [f"w{i}" for i in range(150)]
    texts = [" ".join(dice.choice(pieces[:dice.choice([7, 157])]) for _ in range(dice.choice([5, 90, 130, 400])))
             for _ in range(120)]
    texts += dice.choices(texts, k=60) + [None, "", "", " \t", "W" * 5000]
    rows = [(i * 3, text, dice.choice(["en", "fr", None, ""])) for i, text in enumerate(texts)]
    dice.shuffle(rows)
    labels = {i: (dice.choice([0, 1, None]), dice.choice([0, 1, None])) for i, _, _ in rows if dice.random() < 0.6}
    got = run(documents(rows), spark.createDataFrame([(i, *label) for i, label in labels.items()], LABELS))
    assert len(got) == 3 * 600
    assert got == plain_audit(rows, labels)


def test_repeated_rows_and_missing_numbers(spark, documents):
    """Equal rows are no copies of each other, and a row without a number is never a copy."""
    docs = documents([(1, "x"), (1, "x"), (2, "x"), (None, "x"), (None, "x")]).selectExpr("*", "1 AS good", "2 AS part")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (9, 1, 1)], LABELS)
    got = run(docs, labels)
    assert got["en", "EABCD", 1] == (4, 1, 0, 0, 0, 0, 60)
    assert got["en", "EABCD", 2][:2] == (0, 4) and got["en", "EABCD", 2][4:6] == (2, 2)


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], LABELS)
    assert run(documents([]), labels) == {}
    assert len(run(documents([(1, None)]), labels)) == 600
