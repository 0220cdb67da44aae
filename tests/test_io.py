"""Sinks, side effects and state: object copies and deletes, catalog writes,
incremental state, stream restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from driftwood.operators import objects
from driftwood.plans import feed_loads, sync
from driftwood.session import work_path
from driftwood.sources import catalog, files, incremental, load_log
from driftwood.streaming import micro_batch


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_copy_objects_statuses_and_retry(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{src}/data-collection/a.mp4", b"x" * 100)
    _write(f"{src}/data-collection/b.mp4", b"")
    manifest = spark.createDataFrame(
        [(1, "data-collection/a.mp4", "p/automate/data-collection/a.mp4"),
         (2, "data-collection/b.mp4", "p/automate/data-collection/b.mp4"),
         (3, "data-collection/missing.mp4", "p/automate/data-collection/missing.mp4")],
        "id long, src_key string, dest_key string")
    first = {r["id"]: (r["status"], r["bytes"]) for r in
             objects.copy_objects(manifest, src, dst).collect()}
    assert first == {1: ("copied", 100), 2: ("copied", 0), 3: ("missing", None)}
    assert os.path.getsize(f"{dst}/p/automate/data-collection/a.mp4") == 100
    again = {r["id"]: r["status"] for r in objects.copy_objects(manifest, src, dst).collect()}
    assert again == {1: "copied", 2: "copied", 3: "missing"}
    assert sorted(os.listdir(f"{dst}/p/automate/data-collection")) == ["a.mp4", "b.mp4"]


def test_deletion_manifest_never_removes_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{root}/t/dt=1/_SUCCESS", b"")
    _write(f"{root}/t/dt=1/part-0.parquet", b"abc")
    manifest = spark.createDataFrame([("t/dt=1/_SUCCESS",), ("t/dt=1/part-0.parquet",)], "path string")
    planned = objects.deletion_manifest(manifest, root).collect()
    assert {r["status"] for r in planned} == {"planned"}
    assert sorted(r["uri"] for r in planned) == [f"{root}/t/dt=1/_SUCCESS", f"{root}/t/dt=1/part-0.parquet"]
    assert os.path.exists(f"{root}/t/dt=1/part-0.parquet")
    manifests = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    objects.write_manifests(objects.deletion_manifest(manifest, root), manifests, ("planned",))
    assert spark.read.option("header", True).csv(f"{manifests}/Success").count() == 2


def test_copy_to_tier_is_retry_safe(spark):
    hot = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cold = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{hot}/w/t/dt=1/part-0.parquet", b"abc")
    manifest = spark.createDataFrame([("w/t/dt=1/part-0.parquet",), ("w/t/dt=1/gone.parquet",)], "path string")
    first = {r["path"]: r["status"] for r in objects.copy_to_tier(manifest, hot, cold).collect()}
    assert first == {"w/t/dt=1/part-0.parquet": "copied", "w/t/dt=1/gone.parquet": "missing"}
    again = {r["path"]: r["status"] for r in objects.copy_to_tier(manifest, hot, cold).collect()}
    assert again == first
    assert os.listdir(f"{cold}/w/t/dt=1") == ["part-0.parquet"]
    assert os.path.exists(f"{hot}/w/t/dt=1/part-0.parquet")


def test_write_and_register_adds_columns(spark):
    first = spark.createDataFrame([(1, "a")], "id long, title string")
    second = spark.createDataFrame([(2, "b", 1.5)], "id long, title string, score double")
    name = catalog.unique_name("t")
    location = work_path(spark, name)
    catalog.write_and_register(spark, first, name, location)
    catalog.write_and_register(spark, second, name, location)
    got = sorted((r["id"], r["title"], r["score"]) for r in spark.read.table(name).collect())
    assert got == [(1, "a", None), (2, "b", 1.5)]


def test_upsert_snapshot_repoints_table(spark):
    target = spark.createDataFrame([(1, "old"), (3, "c")], "record_id long, title string")
    name = catalog.unique_name("records")
    catalog.write_and_register(spark, target, name, work_path(spark, name))
    source = spark.createDataFrame([(1, "new"), (2, "b")], "record_id long, title string")
    sync.upsert_snapshot(spark, source, name, ["record_id"])
    rows = sorted((r["record_id"], r["title"]) for r in spark.read.table(name).collect())
    assert rows == [(1, "new"), (2, "b"), (3, "c")]
    sync.upsert_snapshot(spark, source, name, ["record_id"])
    assert sorted((r["record_id"], r["title"]) for r in spark.read.table(name).collect()) == rows


def test_append_missing_second_run_inserts_nothing(spark):
    path = work_path(spark, "target")
    spark.createDataFrame([(1, "old")], "record_id long, title string").write.parquet(path)
    source = spark.createDataFrame([(1, "new"), (2, "b")], "record_id long, title string")
    assert sync.append_missing(spark, source, path, ["record_id"])["inserted"] == 1
    assert sync.append_missing(spark, source, path, ["record_id"])["inserted"] == 0
    assert sorted((r[0], r[1]) for r in spark.read.parquet(path).collect()) == [(1, "old"), (2, "b")]


def test_processed_files_modes(spark):
    root = work_path(spark, "state")
    files_df = spark.createDataFrame([("a",), ("b",)], "file_path string")
    state = incremental.ProcessedFiles(spark, root, "job", "step")
    assert state.new_files(files_df).count() == 2
    state.commit(files_df.where(F.col("file_path") == "a"))
    assert [r[0] for r in state.new_files(files_df).collect()] == ["b"]
    paused = incremental.ProcessedFiles(spark, root, "job", "step", mode="pause")
    paused.commit(files_df)
    assert [r[0] for r in state.new_files(files_df).collect()] == ["b"]
    disabled = incremental.ProcessedFiles(spark, root, "job", "step", mode="disable")
    assert disabled.new_files(files_df).count() == 2


def test_high_water_mark_and_extract(spark):
    import datetime as dt
    root = work_path(spark, "state")
    mark = incremental.HighWaterMark(spark, root, "job", "extract")
    assert mark.read() is None
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), None), (2, dt.datetime(2025, 1, 2),
                                                                     dt.datetime(2025, 1, 5))],
                               "record_id long, created_at timestamp, updated_at timestamp")
    out = work_path(spark, "extract")
    assert sync.extract_changed(spark, df, mark, out) == 2
    assert mark.read() == dt.datetime(2025, 1, 5)
    assert sync.extract_changed(spark, df, mark, out) == 0


def test_extract_stopped_before_its_commit_is_repeated_without_double_rows(spark, monkeypatch):
    df = spark.range(5).selectExpr("id AS record_id", "timestamp'2025-01-01' AS created_at", "CAST(NULL AS timestamp) AS updated_at")
    mark = incremental.HighWaterMark(spark, work_path(spark, "state"), "job", "stopped")
    out = work_path(spark, "extract")

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(mark, "commit", stop)
        with pytest.raises(RuntimeError):
            sync.extract_changed(spark, df, mark, out)
    assert sync.extracted(spark, mark).count() == 0
    assert sync.extract_changed(spark, df, mark, out) == 5
    assert sorted(r["record_id"] for r in sync.extracted(spark, mark).collect()) == [0, 1, 2, 3, 4]


def test_stream_retries_with_back_off():
    waits = []

    class Failing:
        recentProgress = []

        def awaitTermination(self):
            raise RuntimeError("batch failed")

    with pytest.raises(RuntimeError):
        micro_batch.run_with_retries(lambda: Failing(), sleep=waits.append)
    assert waits == [1, 2, 5]
    with pytest.raises(ValueError):
        micro_batch.run_with_retries(lambda: Failing(), retries=101)


def test_stream_restart_does_not_duplicate(spark):
    src = work_path(spark, "stream-src")
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string").write.parquet(src)
    out = work_path(spark, "stream-out")
    checkpoint = work_path(spark, "stream-ckpt")
    calls = {"n": 0}

    def per_batch(batch, batch_id):
        micro_batch.write_batch(batch, out, batch_id)
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("fails after writing once")

    stream = micro_batch.read_stream(spark, src, "parquet", "id long, v string")
    attempts = micro_batch.run_with_retries(
        lambda: micro_batch.for_each_batch(stream, per_batch, checkpoint, available_now=True),
        sleep=lambda s: None)
    assert attempts == 2
    assert sorted(r["id"] for r in micro_batch.read_batches(spark, out, "id long, v string").collect()) == [1, 2]


def test_batch_stopped_after_its_files_were_written(spark, monkeypatch):
    """Files in place without the record of their batch do not count, and the retry writes all rows."""
    batch, out = spark.range(3), work_path(spark, "stopped-batch")

    def stop(*args):
        raise RuntimeError("stopped before the record")

    with monkeypatch.context() as patch:
        patch.setattr(load_log.LoadLog, "record", stop)
        with pytest.raises(RuntimeError):
            micro_batch.write_batch(batch, out, 0)
    assert micro_batch.read_batches(spark, out, "id long").count() == 0
    for _ in range(2):
        micro_batch.write_batch(batch, out, 0)
    micro_batch.write_batch(spark.range(3, 4), out, 1)
    assert sorted(r["id"] for r in micro_batch.read_batches(spark, out, "id long").collect()) == [0, 1, 2, 3]


def test_spigot_passes_frame_through(spark):
    df = spark.range(1000)
    path = work_path(spark, "spigot")
    assert files.spigot(df, path, topk=5) is df
    assert spark.read.json(path).count() == 5


def _partitioned_table(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-01"), (3, "2025-01-02")],
                               "id int, dt string")
    name = catalog.unique_name("parted")
    root = work_path(spark, "store")
    location = f"{root}/{name}"
    catalog.write_and_register(spark, df, name, location, partition_by=["dt"])
    listing = objects.list_files(spark, root).select(
        "path", "size_bytes", "modified_at", F.lit("hot").alias("storage_class"),
        F.lit(name).alias("table_name"), F.regexp_extract("path", r"dt=([^/]+)/", 1).alias("dt"))
    parts = spark.createDataFrame([(name, ["2025-01-01"], 1, ""), (name, ["2025-01-02"], 1, "")],
                                  "tableName string, values array<string>, creationTime long, location string")
    later = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    return name, root, listing, parts, later


def test_jdbc_statements():
    import datetime as dt
    from driftwood.sources import jdbc
    stmt = jdbc.merge_statement("t", "s", ["id"], ["id", "title", "score"])
    assert stmt == ("MERGE INTO t t USING s s ON (t.id = s.id) WHEN MATCHED THEN UPDATE SET "
                    "title = s.title, score = s.score WHEN NOT MATCHED THEN INSERT (id, title, score) "
                    "VALUES (s.id, s.title, s.score)")
    assert "WHEN NOT MATCHED" not in jdbc.merge_statement("t", "s", ["id"], ["id", "url"], update_only=True)
    query = jdbc.pending_window_query("assets", dt.date(2025, 3, 30))
    assert "t.dest_url IS NULL" in query
    assert "TIMESTAMP '2025-03-29 00:00:00'" in query and "TIMESTAMP '2025-03-31 00:00:00'" in query


def test_read_json_frame_sets_bad_lines_aside(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up landing lines for the test, including broken ones.
    lines = ['{"a": 1, "b": "x"}', '{"a": "2"}', '{"a": ', "[1, 2]", "", '{"c": {"d": null}}']
    with open(f"{folder}/part-0.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    frame = files.read_json_frame(spark, folder)
    assert frame.count() == 3
    errors = frame.errors().collect()
    assert len(errors) == 3 and {e["step"] for e in errors} == {"parse"}
    assert sorted(e["record"] for e in errors) == ["", "[1, 2]", '{"a": ']


def test_stream_of_a_catalog_table(spark):
    location = work_path(spark, "streamed")
    name = catalog.unique_name("streamed")
    catalog.write_and_register(spark, spark.range(5), name, location)
    out = work_path(spark, "stream-out")
    query = (micro_batch.read_stream_table(spark, name).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", work_path(spark, "stream-state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4]


def test_stopped_incremental_load_adds_nothing_twice(spark, monkeypatch):
    files_df = spark.createDataFrame([("a", 2), ("b", 3)], "file_path string, lines bigint")
    state = incremental.ProcessedFiles(spark, work_path(spark, "state"), "job", "files")
    target = work_path(spark, "loads")
    with monkeypatch.context() as patch:
        patch.setattr(state, "commit", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            feed_loads.incremental_file_load(spark, files_df, state, target, 1)
    assert feed_loads.loaded_files(spark, state, target).count() == 0
    assert feed_loads.incremental_file_load(spark, files_df, state, target, 2) == 2
    assert feed_loads.incremental_file_load(spark, files_df, state, target, 3) == 0
    assert sorted(map(tuple, feed_loads.loaded_files(spark, state, target).collect())) == [("a", 2, 2), ("b", 3, 2)]


def test_copies_are_dealt_to_many_tasks_and_compared_by_content(spark, tmp_path):
    src, dst = tmp_path / "src", tmp_path / "dst"
    for folder, text in ((src, "new!"), (dst, "old!")):
        folder.mkdir()
        (folder / "f").write_text(text)
    manifest = spark.createDataFrame([(1, "f", "f")], "id bigint, src_key string, dest_key string")
    copied = objects.copy_objects(manifest, str(src), str(dst), tasks=7)
    assert copied.rdd.getNumPartitions() == 7
    assert [r["status"] for r in copied.collect()] == ["copied"]
    assert (dst / "f").read_text() == "new!"
