"""Prefix counts against encoding every prefix with the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from driftwood.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
TEXTS = ["", " ", "a", "it's  we'll\n\n they're ''s x're", "  two  spaces \n \n\tend  ", "don't<|endoftext|>stop <|endoftext|>",
         "é́ naïve 東京 \U0001f600　x\xa0\xa0y\xa0 z\x1c q  r", "x" * 90, "abcde" * 30 + "12345" * 20 + "!?'" * 30,
         "supercalifragilisticexpialidocious" * 3, "ab" * 20 + "<|endoftext|>" + "é" * 40 + "<|endoftext|><|endo",
         " " * 70 + "word", "0123456789" * 9]


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(FILE)


@pytest.fixture(scope="module")
def length():
    library = Tokenizer.from_file(FILE)
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix(counter, length, text):
    assert counter.at_every_prefix(text) == [length(text[:i]) for i in range(len(text) + 1)]


def test_random_texts_and_limits(counter, length):
    dice = random.Random(2)
    parts = [" ", " ", "\n", "\t", "\xa0", " ", "\x1d", "the", "ing", "'s", "'re", "'", "!", "7", "é", "ß", "東", "́",
             "<|endoftext|>", "<|endo"]
    for _ in range(300):
        text = "".join(dice.choice(parts) for _ in range(dice.randint(0, 40)))
        want = [length(text[:i]) for i in range(len(text) + 1)]
        segments, ends = counter.at_boundaries(text)
        assert (ends[-1] if len(ends) else 0) == want[-1], repr(text)
        for limit in (1, 3, 8, 20):
            assert counter.longest_prefix(segments, ends, limit) == max(i for i, n in enumerate(want) if n <= limit)


def test_documents(documents, length, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_SEGMENTS", 5)
    texts = [*TEXTS, None, "word and " * 40_000, "y" * 5000]
    docs = documents(list(enumerate(texts)) + [(0, "again")]).selectExpr("*", "'x' AS n_bytes")
    got = token_counts.count_tokens(docs.drop("n_bytes"), FILE).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = "again" if row["doc_id"] == 0 and row["n_bytes"] == 5 else texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == \
            (len(text.encode()), length(text), length(text) > 512)
        assert length(text[:row["fitting_chars"]]) <= 512
    assert token_counts.count_tokens(documents([]), FILE).count() == 0
    assert token_counts.count_tokens(docs, FILE).count() == len(got)
