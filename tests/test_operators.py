"""Operator behaviour on small hand-built inputs, odd rows included."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, NullType,
                               StringType, StructField, StructType)

from driftwood.frame import ErrorThresholdExceeded, Frame
from driftwood.functions import json_values as J
from driftwood.functions.arrays import replace_array_element
from driftwood.functions.object_keys import key_from_marker
from driftwood.operators import choice, fields, records, relational, schema
from driftwood.plans import catalog_history, sync
from driftwood.sources.ranges import range_predicates


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_kind_and_casts_of_mixed_values(spark):
    df = spark.createDataFrame([(1, '{"a":1}'), (2, '{"a":"2"}'), (3, '{"a":"x"}'),
                                (4, '{"a":null}'), (5, '{"b":1}')], "id int, body string")
    v = J.field(J.parse_object(F.col("body")), "a")
    out = df.select("id", J.kind(v).alias("k"),
                    choice.resolve_cast(v, "bigint").alias("cast"),
                    choice.resolve_project(v, "long").alias("project"))
    assert rows(out, "id", "k", "cast", "project") == [
        (1, "long", 1, 1), (2, "string", 2, None), (3, "string", None, None),
        (4, "null", None, None), (5, None, None, None)]


def test_parse_object_rejects_non_objects(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '[1]', '3', '{"a":', '{"a":1} x', '', None, 'not json']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    out = df.select("id", J.parse_object(F.col("body")).isNotNull().alias("ok"))
    assert [ok for _, ok in rows(out, "id", "ok")] == [True, True] + [False] * 7


def test_numeric_text_and_digits(spark):
    df = spark.createDataFrame([(" 20.5 ",), ("1e3",), ("abc",), ("",), ("007",), (None,)], "t string")
    out = df.select(J.numeric_text(F.col("t")).alias("n"), J.digit_text(F.col("t")).alias("d")).collect()
    assert [r["n"] for r in out] == [20.5, 1000.0, None, None, 7.0, None]
    assert [r["d"] for r in out] == [None, None, None, None, 7, None]


def test_drop_null_fields_through_structs_and_arrays(spark):
    sch = StructType([
        StructField("n", NullType()),
        StructField("s", StructType([StructField("n", NullType()), StructField("v", LongType())])),
        StructField("r", ArrayType(StructType([StructField("n", NullType()),
                                               StructField("v", LongType())]))),
        StructField("e", ArrayType(NullType())),
    ])
    df = spark.createDataFrame([(None, (None, 1), [(None, 1)], [None])], sch)
    out = schema.drop_null_fields(df)
    assert out.columns == ["s", "r", "e"]
    assert out.schema["s"].dataType.fieldNames() == ["v"]
    assert out.schema["r"].dataType.elementType.fieldNames() == ["v"]
    assert out.count() == 1


def test_select_and_drop_paths_inside_arrays(spark):
    df = spark.createDataFrame(
        [(1, (("x", "int"), [("c1", "t1"), ("c2", "t2")])), (2, None)],
        "id int, t struct<k:struct<a:string,b:string>, cols:array<struct<name:string,type:string>>>")
    kept = fields.select_fields(df, ["id", "t.cols.name"])
    assert kept.schema.simpleString() == "struct<id:int,t:struct<cols:array<struct<name:string>>>>"
    assert rows(kept, "id", "t")[1][1] is None
    dropped = fields.drop_fields(df, ["t.cols.type", "t.k"])
    assert dropped.schema.simpleString() == "struct<id:int,t:struct<cols:array<struct<name:string>>>>"


def test_split_rows_nulls_go_to_second_frame(spark):
    df = spark.createDataFrame([(10,), (15,), (20,), (None,)], "age int")
    first, second = fields.split_rows(df, {"age": {">": 10, "<": 20}})
    assert rows(first, "age") == [(15,)]
    assert sorted(r["age"] or -1 for r in second.collect()) == [-1, 10, 20]


def test_apply_mapping_nested_target_and_case(spark):
    df = spark.createDataFrame([(1, "I", 2.675)], "record_id long, op string, score double")
    out = fields.apply_mapping(df, [("record_id", "long", "id", "long"), ("OP", "string", "x.op", "string"),
                                    ("score", "double", "score", "decimal(10,2)"),
                                    ("absent", "string", "extra", "string")])
    assert out.columns == ["id", "x", "score", "extra"]
    r = out.first()
    assert r["x"]["op"] == "I" and r["extra"] is None


def test_merge_staging_keeps_duplicates(spark):
    src = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k int, v string")
    stage = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z")], "k int, v string")
    out = relational.merge_staging(src, stage, ["k"])
    assert sorted((r["k"] or 0, r["v"]) for r in out.collect()) == [
        (0, "n"), (1, "a"), (1, "b"), (2, "x"), (2, "y"), (3, "z")]


def test_insert_missing_and_upsert(spark):
    src = spark.createDataFrame([(1, "new"), (2, "b")], "record_id long, title string")
    tgt = spark.createDataFrame([(1, "old"), (3, "c")], "record_id long, title string")
    assert rows(sync.insert_missing(src, tgt, ["record_id"]), "record_id", "title") == [
        (1, "old"), (2, "b"), (3, "c")]
    assert rows(sync.upsert(src, tgt, ["record_id"]), "record_id", "title") == [
        (1, "new"), (2, "b"), (3, "c")]
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "record_id long, title string")
    with pytest.raises(sync.DuplicateKeyError):
        sync.assert_unique_keys(dup, ["record_id"])


def test_upsert_is_idempotent(spark):
    src = spark.createDataFrame([(1, "new"), (2, None)], "record_id long, title string")
    tgt = spark.createDataFrame([(1, "old"), (3, "c")], "record_id long, title string")
    once = sync.upsert(src, tgt, ["record_id"])
    twice = sync.upsert(src, once, ["record_id"])
    assert rows(once, "record_id", "title") == rows(twice, "record_id", "title")


def test_replicate_applies_last_change_per_key(spark):
    full = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "record_id long, title string")
    changes = spark.createDataFrame(
        [(10, 1, "U", "a2"), (11, 1, "U", "a3"), (11, 1, "U", "a3"), (12, 2, "D", None),
         (13, 4, "I", "d"), (9, 3, "U", "early")],
        "change_seq long, record_id long, op string, title string")
    changes = changes.withColumn("changed_at", F.current_timestamp())
    out = sync.replicate(full, changes, "record_id", start_seq=9, image=["title"])
    assert rows(out, "record_id", "title", "last_change_seq") == [
        (1, "a3", 11), (3, "c", None), (4, "d", 13)]


def test_version_as_of_keeps_ties_and_rollback(spark):
    sch = ("version_id long, table struct<name:string, updateTime:long, "
           "parameters:struct<UPDATED_BY_CRAWLER:string>>")
    versions = spark.createDataFrame(
        [(1, ("A", 10, ("w",))), (2, ("A", 20, ("w",))), (3, ("A", 30, ("w",))),
         (4, ("B", 25, ("w",))), (5, ("A", 20, ("w",))), (6, ("C", 5, (None,)))], sch)
    parts = spark.createDataFrame([("A", ["d1"], 15, "l"), ("B", ["d2"], 26, "l"), ("A", ["d3"], 21, "l")],
                                  "tableName string, values array<string>, creationTime long, location string")
    plan = catalog_history.rollback_plan(versions, parts, "w", 20)
    got = sorted((r["action"], r["name"], r["version_id"], r["creation_time"]) for r in plan.collect())
    assert got == [("delete_partition", "A", None, 21), ("delete_partition", "B", None, 26),
                   ("delete_table", "B", None, None), ("restore_table", "A", 2, None),
                   ("restore_table", "A", 5, None)]


def test_filter_and_map_callbacks(spark):
    df = spark.createDataFrame([(1, {"v": 30}), (2, {"v": 1}), (3, {}), (4, {"v": 0})],
                               "id long, rec map<string,int>")

    def keep(r):
        if r["rec"].get("v") == 0:
            raise ZeroDivisionError("boom")
        return r["rec"]["v"] > 20

    kept, errors = records.filter_records(df, keep, keep=["id"])
    assert rows(kept, "id") == [(1,)]
    assert rows(errors, "id") == [(4,)]

    texts = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"a": null}'), (3, '{"b": 1}'), (4, "[1]")],
                                  "id long, body string")
    out_schema = StructType([StructField("a", LongType())])

    def fn(r):
        return {"a": r["a"]} if r["a"] is not None else None

    mapped = records.tag_map(texts, fn, out_schema, keep=["id"], json_column="body")
    assert rows(mapped, "id", "a", "_is_error") == [(1, 1, False), (2, None, True), (3, None, True),
                                                    (4, None, True)]


def test_map_callback_matches_python(spark, data_root):
    """The feed's map callback equals running the same function in plain Python."""
    import os
    from driftwood.plans import feed_loads
    tables = os.path.join(data_root, "odd")
    got = {r["line_id"]: (r["event_id"], r["value"], r["is_error"])
           for r in feed_loads.map_records_callback(spark, tables).collect()}
    recs = feed_loads.C.json_records(spark, tables).select("line_id", "body").collect()
    expected = {}
    for r in recs:
        try:
            out = feed_loads._event_and_value(json.loads(r["body"]))
            ev = out["event_id"] if out["event_id"] is None or isinstance(out["event_id"], str) \
                else json.dumps(out["event_id"])
            expected[r["line_id"]] = (ev, out["value"], False)
        except Exception:
            expected[r["line_id"]] = (None, None, True)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[0] == v[0] and g[2] == v[2]
        assert (g[1] is None and v[1] is None) or g[1] == v[1] or (g[1] != g[1] and v[1] != v[1])


def test_error_lineage_counts_and_thresholds(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "bad"), (4, "ok")], "id long, v string")
    frame = Frame(df, "f", key="id").check("present", F.when(F.col("v").isNull(), "missing"))
    frame = frame.check("valid", F.when(F.col("v") == "bad", "bad value"))
    assert frame.count() == 2
    assert frame.errors_count() == 2 and frame.stage_errors_count() == 1
    assert rows(frame.error_counts(), "step", "errors", "total") == [("present", 1, 1), ("valid", 1, 2)]
    frame.assert_error_threshold(0, 0)
    with pytest.raises(ErrorThresholdExceeded):
        frame.assert_error_threshold(0, 1)


def test_range_predicates_cover_everything(spark):
    df = spark.createDataFrame([(k,) for k in [-5, 0, 3, 9, 10, 11, 1000]] + [(None,)], "k long")
    for count in (1, 2, 5, 50):
        preds = range_predicates("k", 0, 10, count)
        total = sum(df.where(p).count() for p in preds)
        assert total == 8


def test_replace_array_element_and_keys(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), (None,)], "v array<string>")
    out = [r["r"] for r in df.select(replace_array_element(F.col("v"), F.lit("X"), 1).alias("r")).collect()]
    assert out == [["a", "X", "c"], ["a"], None]
    keys = spark.createDataFrame([("raw/x/data-collection/a/data-collection/b",), ("raw/Data-Collection/a",),
                                  (None,)], "p string")
    got = [r["k"] for r in keys.select(key_from_marker(F.col("p"), "data-collection").alias("k")).collect()]
    assert got == ["data-collection/a/data-collection/b", None, None]


def test_union_conformed_makes_choices(spark):
    a = spark.createDataFrame([(1, 10)], "id int, v int")
    b = spark.createDataFrame([(2, "x")], "id int, v string")
    out = relational.union_conformed(a, b)
    members = sorted(out.schema["v"].dataType.fieldNames())
    assert members == ["__choice_integer", "__choice_string"]
    frame = Frame.from_df(out)
    got = rows(frame.to_df({"v": "cast:string"}), "id", "v")
    assert got == [(1, "10"), (2, "x")]
    assert rows(frame.to_df({"v": "project:integer"}), "id", "v") == [(1, 10), (2, None)]


def test_frame_partitions(spark):
    frame = Frame.from_df(spark.range(100))
    assert frame.repartition(4).num_partitions() == 4
    assert frame.repartition(4).coalesce(2).num_partitions() == 2
    assert frame.coalesce(3, shuffle=True).num_partitions() == 3
    assert frame.head(5).count() == 5


def test_backup_then_restore_gives_back_current_tables(spark, data_root):
    import os
    tables = os.path.join(data_root, "odd")
    versions = spark.read.parquet(f"{tables}/catalog_versions.parquet")
    parts = spark.read.parquet(f"{tables}/catalog_partitions.parquet")
    writer = catalog_history.WRITER
    _, (table_bundles, part_bundles) = catalog_history.write_backup(
        spark, versions, parts, writer, "db")
    restored = catalog_history.restore_rows(table_bundles, part_bundles)
    current = catalog_history.current_versions(versions).where(
        F.col("table.parameters.UPDATED_BY_CRAWLER") == writer)
    assert sorted(r["table_name"] for r in restored.where("type = 'table'").collect()) == \
        sorted(r["name"] for r in current.collect())
    mine = parts.join(current.select(F.col("name").alias("tableName")), "tableName", "left_semi")
    assert restored.where("type = 'partition'").count() == mine.count()
    v_after, p_after = catalog_history.apply_restore(versions, parts, table_bundles, part_bundles)
    assert v_after.count() == versions.count()
    assert p_after.exceptAll(parts).count() == 0 and parts.exceptAll(p_after).count() == 0


def test_apply_rollback_removes_later_changes(spark):
    sch = ("version_id long, table struct<name:string, updateTime:long, "
           "parameters:struct<UPDATED_BY_CRAWLER:string>>")
    versions = spark.createDataFrame(
        [(1, ("A", 10, ("w",))), (2, ("A", 30, ("w",))), (3, ("B", 25, ("w",))),
         (4, ("A", 40, ("other",)))], sch)
    parts = spark.createDataFrame([("A", ["d1"], 15, "l"), ("A", ["d2"], 21, "l"), ("A", ["d2"], 21, "l")],
                                  "tableName string, values array<string>, creationTime long, location string")
    v_after, p_after = catalog_history.apply_rollback(versions, parts, "w", 20)
    assert sorted(r["version_id"] for r in v_after.collect()) == [1, 4]
    assert rows(p_after, "creationTime") == [(15,)]


def test_drop_partitions_from_table(spark):
    from driftwood.session import work_path
    from driftwood.sources import catalog
    df = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], "id int, dt string")
    name = catalog.unique_name("parted")
    catalog.write_and_register(spark, df, name, work_path(spark, name), partition_by=["dt"])
    dropped = catalog.drop_partitions(spark, name, spark.createDataFrame([("2025-01-01",)], "dt string"))
    assert dropped == 1
    assert [r["id"] for r in spark.read.table(name).collect()] == [2]


def test_split_rows_partitions_input_property(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.integers(-50, 80)), max_size=30),
           st.integers(-10, 40), st.integers(0, 60))
    def check(values, lo, hi):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, score int")
        first, second = fields.split_rows(df, {"score": {">": lo, "<": hi}})
        ids = sorted(r["id"] for r in first.union(second).collect())
        assert ids == list(range(len(values)))
        assert all(lo < r["score"] < hi for r in first.collect())

    check()


def test_rename_field_moves_nested_node(spark):
    df = spark.createDataFrame([(1, (2, 3))], "id int, a struct<b:int,c:int>")
    moved = fields.rename_field(df, "a.b", "x.y")
    assert moved.schema.simpleString() == "struct<id:int,a:struct<c:int>,x:struct<y:int>>"
    assert moved.first()["x"]["y"] == 2
    renamed = fields.rename_field(df, "id", "key")
    assert renamed.columns == ["a", "key"]


def test_map_partitions_with_index(spark):
    from pyspark.sql.types import LongType, StructField, StructType
    df = spark.range(10).repartition(3)
    out_schema = StructType([StructField("part", LongType()), StructField("n", LongType())])

    def per_partition(index, recs):
        yield {"part": index, "n": sum(1 for _ in recs)}

    out = records.map_partitions(df, per_partition, out_schema, with_index=True).collect()
    assert sorted(r["part"] for r in out) == [0, 1, 2]
    assert sum(r["n"] for r in out) == 10


def test_write_with_rejects_returns_what_does_not_fit(spark):
    from driftwood.session import work_path
    from driftwood.sources import files
    target = StructType([StructField("id", LongType()), StructField("n", IntegerType())])
    df = spark.createDataFrame([("1", "5"), ("2", "x"), ("y", None)], "id string, n string")
    path = work_path(spark, "rejects")
    rejects = files.write_with_rejects(df, path, target, name="counts")
    assert rejects.count() == 2
    assert [(r["id"], r["n"]) for r in spark.read.parquet(path).collect()] == [(1, 5)]


def test_infer_paths_keeps_conflicting_types(spark):
    df = spark.createDataFrame([(1, '{"a":1}'), (2, '{"a":"2"}'), (3, '{"a":"x"}'), (4, '{"a":null}'),
                                (5, '{"m":[{"v":1},{"v":2.5}],"e":[]}')], "id long, body string")
    got = {(r["path"], r["type"]): r["records"] for r in schema.infer_paths(df, "body").collect()}
    assert got == {("a", "long"): 1, ("a", "string"): 2, ("a", "null"): 1, ("m", "array"): 1,
                   ("m[]", "struct"): 1, ("m[].v", "long"): 1, ("m[].v", "double"): 1,
                   ("e", "array"): 1}


def test_infer_paths_reaches_the_last_container(spark):
    text = '{"a":' * 70 + "12345678901234567890" + "}" * 70
    got = {r["path"]: r["type"] for r in schema.infer_paths(spark.createDataFrame([(text,)], "body string"), "body").collect()}
    assert got == {".".join("a" * n): "struct" for n in range(1, 70)} | {".".join("a" * 70): "long"}


def test_one_object_and_nothing_else(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}{"b":2}', '{"a":1} junk }', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', "[1]", "7", "",
             None, '{"a":', '{"a":1,"a":2}', '{"a":"end of text"}']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = df.select("id", J.parse_object(F.col("t")).isNotNull().alias("ok")).orderBy("id").collect()
    assert [i for i, ok in got if ok] == [0, 1, 11, 12]


def test_numbers_and_times_out_of_range(spark):
    texts = ['{"v":1740000000000}', '{"v":1740000000000000000}', '{"v":12345678901234567890}', '{"v":20.0}', '{"v":1e3}']
    rec = J.field(J.parse_object(F.col("t")), "v")
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        J.kind(rec).alias("kind"), F.unix_millis(J.iso_or_epoch_millis(rec)).alias("ms"), J.as_text(rec).alias("text")).collect()
    assert [r["kind"] for r in got] == ["long", "long", "long", "double", "double"]
    assert [r["ms"] for r in got] == [1740000000000, None, None, None, None]
    assert [r["text"] for r in got][:3] == ["1740000000000", "1740000000000000000", "12345678901234567890"]


def test_map_callback_empty_result_is_an_error(spark):
    texts = spark.createDataFrame([(1, '{"k": "record"}'), (2, '{"k": "none"}'), (3, '{"k": "empty"}'),
                                   (4, '{"k": "raise"}')], "id long, body string")
    out_schema = StructType([StructField("k", StringType())])

    def fn(r):
        if r["k"] == "none":
            return None
        if r["k"] == "empty":
            return {}
        if r["k"] == "raise":
            raise RuntimeError("boom")
        return {"k": r["k"]}

    mapped = records.tag_map(texts, fn, out_schema, keep=["id"], json_column="body")
    assert rows(mapped, "id", "_is_error") == [(1, False), (2, True), (3, True), (4, True)]


def test_apply_mapping_strict_sets_unconvertible_rows_aside(spark):
    df = spark.createDataFrame([(1, "10"), (2, "x"), (3, None)], "id long, n string")
    mappings = [("id", "long", "id", "long"), ("n", "string", "n", "int")]
    frame = fields.apply_mapping_strict(Frame(df, "f", key="id"), mappings)
    assert rows(frame.df, "id", "n") == [(1, 10), (3, None)]
    errors = frame.errors().collect()
    assert [(e["key"], e["step"]) for e in errors] == [("2", "apply_mapping")]


def test_apply_mapping_picks_choice_member_by_source_type(spark):
    a = spark.createDataFrame([(1, 10)], "id long, v long")
    b = spark.createDataFrame([(2, "x")], "id long, v string")
    both = relational.union_conformed(a, b)
    out = fields.apply_mapping(both, [("id", "long", "id", "long"), ("v", "string", "v", "string")])
    assert rows(out, "id", "v") == [(1, None), (2, "x")]


def test_utc_parts_do_not_depend_on_session_zone(spark):
    import datetime as dt
    from driftwood.functions import times
    # Instants around a daylight-saving change in New York, given in UTC.
    instants = [dt.datetime(2025, 3, 9, 2, 9, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 3, 9, 7, 30, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "id int, ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select("id", times.utc_date(F.col("ts")).alias("d"),
                        times.utc_format(F.col("ts"), "HH").alias("h"),
                        times.utc_format(F.col("ts"), "yyyy-MM-dd").alias("day"),
                        F.unix_micros(times.utc_trunc("hour", F.col("ts"))).alias("hour_micros"),
                        ).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(str(r["d"]), r["h"], r["day"]) for r in got] == [
        ("2025-03-09", "02", "2025-03-09"), ("2025-03-09", "07", "2025-03-09"),
        ("2024-12-31", "23", "2024-12-31")]
    expected = [int(t.replace(minute=0, second=0).timestamp()) * 1_000_000 for t in instants]
    assert [r["hour_micros"] for r in got] == expected


def test_vectorized_skips_nulls(spark):
    from driftwood.functions.python import vectorized
    df = spark.createDataFrame([("a",), (None,), ("bcd",)], "t string")
    assert [r["n"] for r in df.select(vectorized(len, "long")(F.col("t")).alias("n")).collect()] == [1, None, 3]
