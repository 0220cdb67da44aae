"""Prepare a text corpus for training, from raw documents to token files.

Every stage takes the documents its predecessor kept and is written before the next
one starts, so a stage that fails can be run again from its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftwood.llm import contamination, mixing, similar_sets, token_files, toxicity
from driftwood.session import cut_lineage, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(spark, docs, tables)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_sets.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out until sources meet their target weights."""
    return mixing.apply_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Position, length and checksum of each document in the token files."""
    return token_files.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), spark, name.replace(" ", "-"))
    return docs
