"""Token files: exact round trips, positions and checksums against the tokenizers library."""

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from driftwood.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


@pytest.mark.parametrize("ids", [[1], [0, 0, 7], list(range(300)) * 2, [5_000_000, 1, 1],
                                 list(range(70_000)) + [3] * 9])
def test_ids_survive_packing(ids):
    packed = token_files.pack_ids(np.array(ids, "<u4"))
    assert token_files.unpack_ids(*packed, len(ids)).tolist() == ids


def test_frequent_ids_take_one_byte():
    ids = np.array([40_000] * 1000 + list(range(600)), "<u4")
    _, control, data = token_files.pack_ids(ids)
    assert len(control) == 400 and len(data) == 1000 + 255 + 345 * 2


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_documents_come_back(spark, documents, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)
    dice = random.Random(4)
    parts = ["The", "naïve", " ", ",", ".", "ing!", "²", "Ⅷ", "K", "\n", "\xa0", "\x1c", "é", "é", "ΣΑΣ", "it's", "12", "<|endoftext|>", "東京", "!", "́"]
    texts = {i * 3 - 50: "".join(dice.choice(parts) for _ in range(dice.randint(0, 50))) for i in range(120)}
    texts |= {1000: None, 1001: "", 1002: "long word " * 30_000}
    rows = list(texts.items())
    dice.shuffle(rows)
    docs = documents(rows).selectExpr("*", "1 AS part", "2 AS start").repartition(5)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in
           token_files.token_digests(docs, FILE).collect()}
    library, start, want = Tokenizer.from_file(FILE), 0, {}
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        want[doc_id] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("word", ["\u09b9\u09df", "\u0917\u095c", "KADI\u0130", "\u05d0\ufb2a", "na\u00efv\u00e9", "\u1112\u1161"])
def test_punctuation_behind_letters_that_the_tokenizer_changes(word):
    library, encode = Tokenizer.from_file(FILE), token_files.word_encoder(FILE)
    texts = [word + end for end in ("", ",", ".", "?!", "...")]
    want = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(pa.array(texts)).to_pylist()] == want


def test_empty_table_and_repeated_ids(documents):
    assert token_files.token_digests(documents([]), FILE).count() == 0
    rows = token_files.token_digests(documents([(2, "a b"), (2, "a b"), (1, "c"), (None, "d")]), FILE).collect()
    assert sorted((r["start"], r["n_tokens"]) for r in rows) == [(0, 2), (2, 2), (4, 3), (7, 3)]
