"""Language prediction: held-out accuracy, bucket counts against plain ones, and odd rows."""

import random

from pyspark.sql import functions as F

from driftwood.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "öt"], "cc": ["eau", "oi", "çé", "que"]}


def text_in(lang, dice, words):
    return " ".join("".join(dice.choice(SYLLABLES[lang]) for _ in range(dice.randint(1, 4))) for _ in range(words))


def test_held_out_documents(documents):
    dice = random.Random(6)
    truth = {i: dice.choice(["aa", "aa", "aa", "bb", "cc"]) for i in range(400)}
    docs = documents([(i, text_in(lang, dice, dice.randint(1, 60)), lang) for i, lang in truth.items()])
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~held))
    assert model.languages == ["aa", "bb", "cc"] and (model.weights == 0).mean() > 0.5
    got = language_id.predict(docs.where(held), model).collect()
    assert len(got) > 80
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in got) >= 0.98 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_buckets_hold_the_ngrams_of_one_text_only():
    texts = ["abcab", "", "é", "Zz東x", None, "ab"]
    together = list(language_id.bucket_counts(language_id.pa.array(texts)))
    for text, counts in zip(texts, together, strict=True):
        n = len(text or "")
        assert counts.sum() == sum(max(0, n - k) for k in range(3))
        assert (counts == next(language_id.bucket_counts(language_id.pa.array([text], "string")))).all()


def test_odd_rows(documents):
    docs = documents([(1, None, "aa"), (2, "12 !?", "aa"), (3, "katomi", None), (4, "katomi " * 50_000, "aa"),
                      (4, "ka", "aa"), (5, "", "bb")]).selectExpr("*", "0 AS score", "'x' AS lettered")
    got = {(r["doc_id"], r["lang_pred"]) for r in language_id.predict(docs, language_id.fit(docs)).collect()}
    assert {(1, "und"), (2, "und"), (5, "und"), (4, "aa")} <= got
    nothing = language_id.fit(docs.where("lang IS NULL"))
    assert {r["lang_pred"] for r in language_id.predict(docs, nothing).collect()} == {"und"}
    assert language_id.predict(documents([]), nothing).count() == 0
