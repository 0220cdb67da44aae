"""Resumed replication, its stops and restarts, and a second resync of copied files."""

import os

from pyspark.sql import functions as F

from driftwood.plans import asset_stores, replication, sync
from driftwood.session import read_table, work_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_cut_gives_the_table_of_one_run(spark, data_root):
    tables = os.path.join(data_root, "odd")
    source, changes = (read_table(spark, tables, name) for name in ("record_source", "record_changes"))
    want = sync.replicate_changes(spark, tables)
    for share in (0.1, 0.8):
        replica = replication.Replica(spark, work_path(spark, "replica-test"))
        cut = int(changes.agg(F.percentile("change_seq", share)).first()[0])
        replica.run(source, changes, upto=cut)
        replica.write(source, changes)                      # stops before the position is recorded
        replica.run(source, changes)
        assert rows(replica.table().select(*want.columns)) == rows(want)
        replica.run(source, changes)                        # nothing is new
        last = replica.runs().orderBy(F.desc("run")).first()
        assert (last["run"], last["inserts"], last["updates"], last["deletes"]) == (3, 0, 0, 0)
        replica.run(source, changes, reload=True)
        assert rows(replica.table().select(*want.columns)) == rows(want)


def test_current_versions_are_the_replicated_table(spark, data_root):
    tables = os.path.join(data_root, "odd")
    current = replication.record_history(spark, tables).where("is_current")
    columns = ["record_id", *replication.IMAGE]
    assert rows(current.select(*columns)) == rows(sync.replicate_changes(spark, tables).select(*columns))


def test_second_resync_finds_nothing_to_copy(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assets, source, copies = (read_table(spark, tables, name) for name in ("media_assets", "source_files", "copied_files"))
    target = work_path(spark, "copies-test")
    first = asset_stores.resync(assets, source, copies, target)
    replaced = spark.read.parquet(target)
    totals = asset_stores.resync_totals(first, replaced)
    assert totals["copied"] == replaced.count() > 0 and totals["failed"] == 0 and totals["bytes"] > 0
    store = copies.join(replaced, "path", "left_anti").unionByName(replaced)
    again = asset_stores.compare_copies(assets, source, store)
    assert again.where(F.col("status").isin("missing", "changed")).count() == 0
    assert rows(again.select("id", "sha256")) == rows(first.select("id", "sha256"))
