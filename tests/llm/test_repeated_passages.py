"""Removal of repeated passages against a version that keeps every window in a dictionary."""

import random
import re

import pytest

from driftwood.llm import repeated_passages


def plain_removal(rows):
    first, result = {}, []
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, (_, text) in enumerate(rows)}
    for i, (doc_id, _) in enumerate(rows):
        for at in range(len(split[i]) - 12):
            window = tuple(split[i][at:at + 13])
            first[window] = min(doc_id, first.get(window, doc_id))
    for i, (doc_id, _) in enumerate(rows):
        gone = {at + k for at in range(len(split[i]) - 12) if first[tuple(split[i][at:at + 13])] < doc_id
                for k in range(13)}
        result.append((doc_id, len(split[i]), len(gone), " ".join(w for k, w in enumerate(split[i]) if k not in gone)))
    return sorted(result)


@pytest.mark.parametrize("phrases", [80_000, 15])
def test_against_a_dictionary_of_windows(documents, monkeypatch, phrases):
    monkeypatch.setattr(repeated_passages, "PHRASES", phrases)
    dice = random.Random(9)
    words = ["".join(dice.choice("abcdé\x1c\xa0") for _ in range(dice.randint(1, 3))) for _ in range(60)]
    new = lambda n: [dice.choice(words) for _ in range(n)]
    passages = [new(dice.randint(10, 40)) for _ in range(12)]
    common = new(15)
    rows = []
    for i in dice.sample(range(-50, 1000), 150):
        text = new(dice.randint(0, 30))
        for _ in range(dice.randint(0, 3)):
            passage = dice.choice(passages)
            start = dice.randint(0, 5)
            text += passage[start:] + new(dice.randint(0, 4))
        if dice.random() < 0.4:
            text = common + text
        rows.append((i, dice.choice(["", "\n "]) + dice.choice([" ", "\t\n"]).join(text)))
    rows += [(2000 + i, rows[i][1]) for i in range(20)]
    rows += [(3000, None), (3001, ""), (3002, "a " * 12), (3003, "a " * 14), (3004, "a " * 13),
             (3005, "z " + "a " * 20_000), (3006, rows[0][1]), (3006, rows[0][1]), (3006, rows[1][1])]
    dice.shuffle(rows)
    docs = documents(rows).selectExpr("*", "1 AS `group`", "2 AS shard").repartition(6)
    got = sorted(map(tuple, repeated_passages.remove_repeats(docs).collect()))
    assert got == plain_removal(rows)


def test_empty_table(documents):
    assert repeated_passages.remove_repeats(documents([])).count() == 0
