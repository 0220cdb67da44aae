"""Repairing the catalog's partitions by policy."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from driftwood.plans import partition_repair as repair
from driftwood.session import read_table

NOW = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("policy", [repair.LOG, repair.DELETE, repair.DEPRECATE])
def test_second_run_adds_nothing(spark, data_root, policy):
    listing, versions, partitions = (read_table(spark, os.path.join(data_root, "odd"), name)
                                     for name in ("object_listing", "catalog_versions", "catalog_partitions"))
    report = repair.compare_partitions(listing, versions, partitions).cache()
    counts = {row["status"]: row["count"] for row in report.groupBy("status").count().collect()}
    assert counts["added"] and counts["vanished"]
    repaired = repair.repaired_partitions(partitions, report, policy, NOW).cache()
    again = repair.compare_partitions(listing, versions, repaired).cache()
    assert again.where("status = 'added'").isEmpty()
    assert again.where("status = 'kept'").count() == counts["added"] + counts.get("kept", 0)
    gone = report.where("status = 'vanished'").selectExpr("table_name AS tableName", "dt")
    touched = repaired.withColumn("dt", F.try_element_at("values", F.lit(1))).join(gone, ["tableName", "dt"], "left_semi") \
        .where("location NOT LIKE 'warehouse/archive/%'")
    if policy == repair.DELETE:
        assert touched.isEmpty()
    else:
        assert not touched.isEmpty() and touched.where(F.col("deprecated") != (policy == repair.DEPRECATE)).isEmpty()
    assert repaired.where("deprecated").count() == (touched.count() if policy == repair.DEPRECATE else 0)
    archive = "location LIKE 'warehouse/archive/%'"
    assert repaired.where(archive).drop("deprecated").exceptAll(partitions.where(archive)).isEmpty()
    assert repaired.where(archive).count() == partitions.where(archive).count()


def test_nested_hidden_and_unknown_files(spark):
    """Rows made up for the test."""
    listing = spark.createDataFrame(
        [("a/dt=1/x", 5), ("a/dt=1/sub/y", 6), ("a/dt=2/_SUCCESS", 0), ("a/dt=3", 1), ("a/dt=1/dt=9/z", 7), ("b/dt=1/x", 1)],
        "path string, size_bytes long")
    versions = spark.sql("""SELECT 1L AS version_id, named_struct('name', 't', 'location', 'old/', 'updateTime', 1L) AS table
                            UNION ALL SELECT 2L, named_struct('name', 't', 'location', 'a/', 'updateTime', 1L)""")
    partitions = spark.createDataFrame([("t", ["2"], 0, "a/dt=2/"), ("t", [], 0, "a/"), ("u", ["1"], 0, "b/dt=1/")],
                                       "tableName string, values array<string>, creationTime long, location string")
    report = repair.compare_partitions(listing, versions, partitions).drop("folder")
    assert sorted(map(tuple, report.collect())) == [("t", "1", "added", 3, 18), ("t", "2", "vanished", 0, 0)]
    with pytest.raises(ValueError):
        repair.repaired_partitions(partitions, report, "drop", NOW)
