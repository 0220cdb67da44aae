"""Jobs whose result no SQL statement states, checked against plain-Python
versions of the same rules over the odd tables (nulls, repeats, broken lines)."""

import collections
import json
import os
import re

import pytest

from driftwood.plans import crawler, feed_json, feed_loads

NUMERIC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def kind_of(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "long"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "struct"
    return "array"


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def json_records(spark, odd):
    """line_id -> parsed object, for JSON-source lines that are one object (once per line)."""
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet")
    sources = spark.read.parquet(f"{odd}/feed_sources.parquet")
    rows = lines.join(sources.where("format = 'json'").select("source_id"), "source_id", "left_semi") \
        .select("line_id", "body").distinct().collect()
    out = {}
    for r in rows:
        try:
            value = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if isinstance(value, dict):
            out[r["line_id"]] = value
    return out


def test_resolve_all_choices_matches_python(spark, odd, json_records):
    kinds = collections.defaultdict(set)
    for rec in json_records.values():
        for k, v in rec.items():
            if v is not None:
                kinds[k].add(kind_of(v))
    multi = sorted((k for k, s in kinds.items() if len(s) > 1), key=lambda n: (n.lower(), n != n.lower(), n))
    got = feed_json.resolve_all_choices(spark, odd)
    seen, expected_cols = {}, ["line_id"]
    for name in multi:
        n = seen.get(name.lower(), 0)
        seen[name.lower()] = n + 1
        expected_cols.append(name if n == 0 else f"{name}_{n + 1}")
    assert got.columns == expected_cols
    rows = {r["line_id"]: r for r in got.collect()}
    assert rows.keys() == json_records.keys()
    for line_id, rec in json_records.items():
        for name, col in zip(multi, expected_cols[1:]):
            value = rec.get(name)
            got_text = rows[line_id][col]
            if isinstance(value, (bool, dict, list)) or value is None:
                assert (got_text is None) == (value is None)
            else:
                assert got_text == value if isinstance(value, str) else float(got_text) == value


def test_unnest_feed_keeps_every_field(spark, odd, json_records):
    """Every nested field has a column, and every value of a record is found there."""
    def leaves(value, steps=()):
        for key, child in value.items():
            if isinstance(child, dict):
                yield from leaves(child, (*steps, key))
            else:
                yield (*steps, key), child

    fields = sorted({steps for rec in json_records.values() for steps, _ in leaves(rec)})
    taken, names = {}, {}
    for steps in fields:
        name = ".".join(steps)
        taken[name.lower()] = taken.get(name.lower(), 0) + 1
        names[steps] = name if taken[name.lower()] == 1 else f"{name}_{taken[name.lower()]}"
    got = feed_json.infer_and_unnest(spark, odd)
    assert got.columns == ["line_id", "source_id", *names.values()]
    rows = {r["line_id"]: r.asDict() for r in got.collect()}
    assert rows.keys() == json_records.keys()
    for line_id, rec in json_records.items():
        values = dict(leaves(rec))
        for steps, name in names.items():
            value, found = values.get(steps), rows[line_id][name]
            if value is None:
                assert found is None
            elif isinstance(value, list):
                assert json.loads(found) == value
            elif isinstance(found, str) and not isinstance(value, str):
                assert json.loads(found) == value
            else:
                assert found == value


def crawl_actions(spark, lines, catalog, partitions, **policy):
    """Run a crawl over made-up landing files and catalog tables."""
    lines = spark.createDataFrame(lines, "source_id long, file_path string, body string")
    sources = spark.createDataFrame([(1, None, None), (2, "id;t", ";")], "source_id long, csv_columns string, csv_separator string")
    versions = spark.createDataFrame(
        [(i, (f"{name}_src_1", 5, location, columns)) for i, (name, location, columns) in enumerate(catalog)],
        "version_id long, table struct<name string, updateTime long, location string, "
        "columns array<struct<name string, type string>>>")
    known = spark.createDataFrame(partitions, "tableName string, values array<string>")
    rows = crawler.crawl(lines, sources, versions, known, **policy).collect()
    return {r["table_name"].removesuffix("_src_1"): (r["action"], r["partitions"], r["new_partitions"]) for r in rows}, rows


def test_crawl_policies(spark):
    path = "landing/{0}/src-1/dt=2025-03-0{1}/part-0.{2}".format
    lines = [(1, path("a", 1, "json"), '{"x":1}'), (1, path("b", 1, "json"), '{"x":1,"y":"t"}'),
             (1, path("c", 1, "json"), '{"x":1}'), (1, path("c", 2, "json"), '{"x":2}'), (2, path("d", 1, "csv"), "1;2025"),
             (1, path("e", 1, "json"), '{"x":1}'), (1, path("e", 1, "json"), '{"x":"1"}')]
    x = [("x", "bigint")]
    catalog = [("a", "landing/a/src-1", x), ("b", "landing/b/src-1", x), ("c", "landing/c/src-1", x),
               ("gone", "landing/gone", x), ("kept", "warehouse/kept", x)]
    partitions = [(f"{name}_src_1", ["2025-03-01"]) for name in "abc"]
    got, rows = crawl_actions(spark, lines, catalog, partitions)
    assert got == {"a": ("unchanged", 1, 0), "b": ("update", 1, 0), "c": ("update", 2, 1), "d": ("create", 1, 1),
                   "e": ("create", 1, 1), "gone": ("deprecate", 0, 0)}
    columns = {r["table_name"].removesuffix("_src_1"): [tuple(c) for c in r["columns"]] for r in rows}
    assert columns["d"] == [("id", "string"), ("t", "string")] and columns["e"] == [("x", "choice<bigint,string>")]
    assert crawl_actions(spark, lines, catalog, partitions, delete_behavior="DELETE_FROM_DATABASE")[0]["gone"][0] == "delete"
    assert crawl_actions(spark, lines, catalog, partitions, update_behavior="LOG")[0]["b"][0] == "log_change"


def test_crawl_finds_every_folder_and_key(spark, odd):
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet").select("file_path", "body").collect()
    parts = collections.defaultdict(set)
    keys = collections.defaultdict(set)
    for r in lines:
        folder = "/".join(r["file_path"].split("/")[:3])
        parts[folder].add(re.search(r"/dt=([^/]+)/", r["file_path"]).group(1))
        try:
            value = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            value = None
        if isinstance(value, dict):
            keys[folder].update(value)
    got = {r["location"]: r for r in crawler.crawl_feed_catalog(spark, odd).collect()}
    assert set(got) == set(parts)
    for folder, dts in parts.items():
        assert got[folder]["partitions"] == len(dts)
        assert got[folder]["columns"]
        if keys[folder]:
            assert {c["column"] for c in got[folder]["columns"]} == keys[folder]


def test_stream_batch_retry_counts_every_line(spark, odd):
    got = feed_loads.stream_batch_retry(spark, odd).collect()
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet")
    expected = {r["source_id"]: r["count"] for r in lines.groupBy("source_id").count().collect()}
    assert {r["source_id"]: r["lines"] for r in got} == expected
    assert {r["attempts"] for r in got} == {2}
