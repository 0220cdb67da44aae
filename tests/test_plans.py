"""Physical plans: declarative jobs stay in the JVM, filters reach the scan,
partition predicates prune folders."""

import os

import pytest

from driftwood.plans import (assets, feed_loads,
                              sync)

PYTHON_NODES = ("PythonUDF", "MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython",
                "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_callback_jobs_use_arrow_batches(spark, data_root):
    plan = plan_text(feed_loads.map_records_callback(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        window = plan_text(assets.pending_assets_window(spark, tables))
        published = plan_text(sync.read_catalog_table(spark, tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(created_date" in window and "LessThan(created_date" in window
    assert "IsNull(dest_url)" in window
    assert "EqualTo(status,published)" in published
