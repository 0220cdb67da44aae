"""Group documents whose sets of word shingles overlap, by an exact Jaccard join.

Candidates come from PartEnum signatures.  Sets of similar size share a size band,
and a band bounds by how many shingles two linked sets can differ.  The domain of
shingles is partitioned into more parts than that, so two linked sets agree on some
part as a whole; each part a set uses gives one signature, and no link is missed.

1. Every text becomes its set and its signatures; equal sets meet as one class.
   Parts that hold nothing but widespread shingles, such as a licence line, would
   bring unlike texts together.  They are left out where enough other parts remain.
2. Classes that share a signature form a candidate group.  Each group is first
   compared with one member, the one that shares most signatures with others.
   That settles families of near copies without pairing their members.
3. Groups that hold more than one component after that are compared with three more
   members, then with the next 60, the next 16,320 and so on, until no group is open.
   Left out are members connected already and those whose sketches differ in more places
   than a link allows, which costs no look at the sets.

All comparisons use whole sets, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.components import component_stars
from driftwood.llm.packed_rows import pack_by_key, unpack
from driftwood.llm.words import Words, find_words, mix, ngram_hashes, text_blocks, word_hashes
from driftwood.session import cut_lineage, free_shuffles, read_table, ship_code_with_tasks

SHINGLE = 5
SHARDS_PER_PARTITION = 4
SPARSE = np.uint64(0xA5A5A5A5A5A5A5A5)
# Shingles that several of these documents share count as widespread.  The sample only
# decides how many comparisons are made, never which links are found.
SAMPLE_DOCUMENTS, WIDESPREAD = 4_000, 4
# Bits of a set's sketch.  A shingle flips one bit, so sets differ at least as much as sketches.
SKETCH_BITS = 1024
# Components are renewed between comparisons after so many new links; fewer save less than that costs.
MANY_LINKS = 1_000
# Text that a task turns into sets at once; its hashes and signatures take many times as much memory.
SET_BYTES = 500_000


def band_ends() -> np.ndarray:
    """Largest set size of each band.  A set links only with sets of its own band and
    the next, as sizes of linked sets differ by a quarter at most (4 : 5)."""
    ends = [0]
    while ends[-1] < 1 << 40:
        ends.append((ends[-1] + 1) * 5 // 4)
    return np.array(ends)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, and where each text's set begins.

    Texts of one to four words have one shingle: all their words.
    """
    hashes, rows = word_hashes(words), words.rows()
    shingles, at = ngram_hashes(hashes, words.first, SHINGLE)
    found, owners = [shingles], [rows[at]]
    lengths = np.diff(words.first)
    for n in range(1, SHINGLE):
        if (lengths == n).any():
            shingles, at = ngram_hashes(hashes, words.first, n)
            whole = lengths[rows[at]] == n
            found.append(shingles[whole])
            owners.append(rows[at][whole])
    shingles, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(lengths) + 1))


def set_signatures(shingles: np.ndarray, first: np.ndarray, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the set they belong to.

    A set takes part in its own size band and in the one below, as the larger side of
    a link.  Where linked sets differ by ``k`` shingles at most, more than ``k`` parts
    with a shingle that isn't ``widespread`` (sorted hashes) include one that the other
    set holds unchanged; those parts suffice then.  A set with fewer gives all its parts
    and one more signature, which it shares with any partner in the same position.
    """
    ends, sizes = band_ends(), np.diff(first)
    own = np.searchsorted(ends, sizes)
    seeded = mix(shingles)
    place = np.minimum(np.searchsorted(widespread, shingles), max(0, len(widespread) - 1))
    telling = widespread[place] != shingles if len(widespread) else np.ones(len(shingles), bool)
    signatures, owners = [], []
    for band in (own, own - 1):
        used = (sizes > 0) & (band > 0)
        differences = ends[np.maximum(band, 0)] // 4
        parts = np.where(used, (differences + 1) * 23 // 20 + 2, 0)
        starts = np.cumsum(parts) - parts
        n_parts = np.repeat(parts, sizes)
        inside = np.flatnonzero(n_parts)
        values = seeded[inside]
        slot = ((values >> np.uint64(32)) * n_parts[inside].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        slot += np.repeat(starts, sizes)[inside]
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, slot, mix(values))
        of_slot = np.repeat(np.arange(len(sizes)), parts)
        told = np.bincount(slot[telling[inside]], minlength=len(sums)) > 0
        scarce = used & (np.bincount(of_slot[told], minlength=len(sizes)) <= differences)
        filled = np.flatnonzero(told | scarce[of_slot] & (np.bincount(slot, minlength=len(sums)) > 0))
        label = (np.repeat(band, parts) << 40) + np.arange(len(sums)) - np.repeat(starts, parts)
        signatures.append(mix(sums[filled] ^ mix(label[filled].astype(np.uint64) + np.uint64(1))))
        owners.append(of_slot[filled])
        sparse = np.flatnonzero(used & (np.bincount(of_slot[filled], minlength=len(sizes)) <= differences))
        signatures.append(mix(SPARSE ^ band[sparse].astype(np.uint64)))
        owners.append(sparse)
    return np.concatenate(signatures), np.concatenate(owners)


SETS = "node long, shingles array<long>, sketch array<long>"


def _signatures(shards: int, widespread: np.ndarray):
    """Per document a fingerprint of its set (with the set's size) and, with size -1, its
    signatures.  Copies within a block leave the signatures to their first document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=SET_BYTES):
            docs = batch.column("doc_id").to_numpy()
            shingles, first = shingle_sets(find_words(batch.column("text"), lower=True))
            sizes = np.diff(first)
            prints = np.zeros(len(docs), np.uint64)
            np.add.at(prints, np.repeat(np.arange(len(docs)), sizes), mix(shingles ^ SPARSE))
            order = np.lexsort((docs, prints))
            copies = np.zeros(len(docs), bool)
            copies[order[1:]] = prints[order][1:] == prints[order][:-1]
            found, owners = set_signatures(shingles, first, widespread)
            kept = ~copies[owners]
            keys = np.concatenate([prints, found[kept]])
            ids = np.concatenate([docs, docs[owners[kept]]])
            sizes = np.concatenate([sizes, np.full(int(kept.sum()), -1)])
            spread = np.where(sizes < 0, keys, mix(ids.astype(np.uint64)))
            shard = (spread >> np.uint64(33)).astype(np.int64) % shards
            order = np.argsort(shard, kind="stable")
            yield pack_by_key(shard[order], "shard", {"signatures": keys[order], "docs": ids[order],
                                                      "sizes": sizes[order]})
    return find


def _meet(found: pa.Table) -> pa.Table:
    """Fingerprints of all sets, and signatures that several documents share."""
    keys, docs, sizes = (unpack(found, name, kind) for name, kind in
                         (("signatures", "<i8"), ("docs", "<i8"), ("sizes", "<i8")))
    part = np.flatnonzero(sizes < 0)
    part = part[np.argsort(keys[part], kind="stable")]
    same = keys[part][1:] == keys[part][:-1]
    shared = np.zeros(len(part), bool)
    shared[1:] |= same
    shared[:-1] |= same
    kept = np.concatenate([np.flatnonzero(sizes >= 0), part[shared]])
    return pa.table({"signature": keys[kept], "doc_id": docs[kept], "size": sizes[kept]})


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 64-bit words per set: for each bit, whether an odd number of shingles fall on it."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places = rows * SKETCH_BITS + (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(places, minlength=(len(first) - 1) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, SKETCH_BITS // 64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text and its sketch."""
    for batch in text_blocks(batches, limit=SET_BYTES):
        shingles, first = shingle_sets(find_words(batch.column("text"), lower=True))
        sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
        words = SKETCH_BITS // 64
        sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(first)) * words, pa.int32()),
                                          pa.array(sketches(shingles, first).ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets, sketch], ["node", "shingles", "sketch"])


def widespread_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of shingles that several documents of a fixed-size sample hold."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(_sets, SETS)
    found = (sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
             .where(F.col("count") >= WIDESPREAD).select("shingle").toArrow())
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def led_groups(members: DataFrame) -> DataFrame:
    """Members (``signature``, ``node``) of groups that more than one node belongs to.

    ``nth`` numbers a group's members, those first that share most signatures with others;
    ``lead`` is the first.
    """
    group = Window.partitionBy("signature")
    shared = (members.repartition("signature").distinct()
              .withColumn("members", F.count("*").over(group)).where("members > 1"))
    weighted = shared.select("signature", "node", F.sum("members").over(Window.partitionBy("node")).alias("weight"))
    order = group.orderBy(F.desc("weight"), "node")
    return weighted.select("signature", "node", F.row_number().over(order).alias("nth"),
                           F.first("node").over(order).alias("lead"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets have at least 80 % of their union in common."""
    pairs = cut_lineage(pairs, pairs.sparkSession, "pairs")
    # Only the sets of the pairs are moved, not all of them in every turn.
    side = lambda node: (sets.select(F.col("node").alias(node), F.col("shingles").alias(f"of_{node}"))
                         .join(pairs.select(node).distinct(), node, "left_semi"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def open_groups(members: DataFrame) -> DataFrame:
    """Members of the groups that hold more than one component."""
    group = Window.partitionBy("signature")
    return (members.select("*", F.min("component").over(group).alias("low"), F.max("component").over(group).alias("high"))
            .where("low < high").drop("low", "high"))


def in_components(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members with their component in ``parts``; only groups that are still open."""
    joined = members.drop("component").join(parts, "node", "left")
    return open_groups(joined.withColumn("component", F.coalesce("component", "node")))


def linked_components(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes that links within the groups of ``members`` join to a smaller one."""
    spark = members.sparkSession
    others = members.where("nth > 1")
    pairs = others.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()
    parts = component_stars(linked(pairs, sets))

    rest = in_components(others.select("signature", "node", (F.col("nth") - 1).alias("nth")), parts)
    sketch = sets.select("node", "sketch", F.size("shingles").alias("size"))
    groups = cut_lineage(rest.join(sketch, "node"), spark, "groups")
    start, links = 1, []
    differ = F.aggregate(F.zip_with("sketch", "lead_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    while groups.where(F.col("nth") > start).limit(1).count():
        end = 4 * start * start
        leads = groups.where(F.col("nth").between(start, end - 1)).select(
            "signature", *[F.col(name).alias(f"lead_{name}") for name in ("node", "nth", "component", "sketch", "size")])
        near = (F.col("nth") > F.col("lead_nth")) & (F.col("component") != F.col("lead_component")) \
            & (9 * differ <= F.col("size") + F.col("lead_size"))
        pairs = (groups.join(leads, (groups["signature"] == leads["signature"]) & near)
                 .select(F.least("node", "lead_node").alias("a"), F.greatest("node", "lead_node").alias("b")).distinct())
        found = cut_lineage(linked(pairs, sets), spark, "links")
        start = end
        groups = groups.where(F.col("nth") >= start)
        n_found = found.count()
        if n_found:
            links.append(found)
        if n_found >= MANY_LINKS:
            parts, links = component_stars(reduce(DataFrame.union, links, parts.toDF("a", "b"))), []
            groups = cut_lineage(in_components(groups, parts), spark, "groups")
        free_shuffles(spark)
    return component_stars(reduce(DataFrame.union, links, parts.toDF("a", "b"))) if links else parts


def similar_documents(docs: DataFrame) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links.  Texts differ by more than the case of A-Z and white space.
    Null texts and those without words have no shingles and no links.  Where rows
    share a ``doc_id``, each gives a result row, and links are checked on one of them.
    Rows without a ``doc_id`` are left out.
    """
    ship_code_with_tasks()
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions")) * SHARDS_PER_PARTITION
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = (docs.mapInArrow(_signatures(shards, widespread_shingles(docs)), "shard int, signatures binary, docs binary, sizes binary")
             .groupBy("shard").applyInArrow(_meet, "signature long, doc_id long, size long"))
    found = cut_lineage(found, spark, "signatures")
    whole = found.where("size >= 0")
    equal = whole.where("size > 0").groupBy("signature", "size").agg(F.min("doc_id").alias("node"))
    classes = cut_lineage(whole.join(equal, ["signature", "size"], "left")
                          .select("doc_id", "size", F.coalesce("node", "doc_id").alias("node")), spark, "classes")
    members = (found.where("size < 0").select("signature", "doc_id").join(classes, "doc_id")
               .select("signature", "node"))
    members = cut_lineage(led_groups(members), spark, "members")
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    sets = cut_lineage(docs.join(nodes, "doc_id", "left_semi").mapInArrow(_sets, SETS)
                       .groupBy("node").agg(F.max(F.struct("shingles", "sketch")).alias("set"))
                       .select("node", "set.*"), spark, "sets")
    free_shuffles(spark)
    parts = linked_components(members, sets)
    return (classes.join(parts, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_documents(read_table(spark, tables, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near duplicates, and all others' columns as they were.

    Rows without a ``doc_id`` belong to no group and stay.  Of rows that are equal in all
    columns one stays, with or without a ``doc_id``.
    """
    ids = cut_lineage(similar_documents(docs).groupBy("doc_id")
                      .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("n"))
                      .where("stays"), docs.sparkSession, "kept")
    repeated = cut_lineage(ids.where("n > 1").select("doc_id"), docs.sparkSession, "repeated")
    once = docs.join(ids.where("n = 1"), "doc_id", "left_semi").select(*docs.columns)
    others = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id IS NULL"))
    return once.union(others.dropDuplicates())
