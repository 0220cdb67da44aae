"""The whole pipeline on a small corpus built here."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline

DICE = random.Random(31)
WORDS = ["".join(DICE.choice("klmnopaeiu") for _ in range(DICE.randint(2, 8))) for _ in range(3000)]


def some_text(n):
    return " ".join(DICE.choice(WORDS) for _ in range(n))


def test_each_stage_takes_effect(spark, documents, tmp_path):
    texts = {i: some_text(DICE.randint(20, 200)) for i in range(300)}
    toxic = {i for i in texts if i % 6 == 0}
    for i in toxic:                                   # made-up insult for the test
        texts[i] += " nitwit"
    copies = {i: i - 100 for i in range(201, 230) if i not in toxic and i - 100 not in toxic}
    texts |= {i: texts[of] for i, of in copies.items()}
    item = some_text(30)
    leaks = {i for i in range(50, 60) if i not in toxic}
    for i in leaks:
        texts[i] += " " + item
    tables = str(tmp_path)
    documents([(i, text, "en", "ab"[i % 2]) for i, text in texts.items()] + [(900, None), (901, "")]) \
        .write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts if i not in leaks], "doc_id long, toxic int") \
        .write.parquet(f"{tables}/labels.parquet")

    docs, seen = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns = docs.columns
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = os.path.join(tables, f"stage-{at}")
        stage(spark, docs, tables).write.parquet(out)
        docs = spark.read.parquet(out)
        assert at == 4 or docs.columns == columns, name
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert len(seen[0] ^ ((set(texts) | {900, 901}) - toxic)) <= 3
    assert seen[1] == seen[0] - {i for i, of in copies.items() if of in seen[0]}
    assert seen[2] == seen[1] - leaks
    assert seen[3] <= seen[2] and seen[4] == seen[3]
    assert docs.agg(F.min("start")).first()[0] == 0
