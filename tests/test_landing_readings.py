"""The readings table of the whole feed: nothing is lost, and reruns add nothing."""

import datetime as dt
import os

from driftwood.plans import feed_common, landing_readings
from driftwood.session import work_path


def test_every_line_is_accepted_rejected_or_a_header(spark, data_root):
    tables = os.path.join(data_root, "odd")
    tagged = landing_readings.tagged_lines(spark, tables)
    table = landing_readings.ReadingsTable(spark, work_path(spark, "landing-test"))
    loaded = table.load(tagged)
    assert table.load(tagged) == 0
    good = [r["line_id"] for r in table.readings().select("line_id").collect()]
    bad = [r["line_id"] for r in table.quarantine().select("line_id").collect()]
    assert len(good) + len(bad) == len(set(good) | set(bad)) == loaded
    lines = feed_common.lines(spark, tables).join(feed_common.sources(spark, tables), "source_id", "left")
    headers = {r["line_id"] for r in lines.where("format = 'csv' AND body = csv_columns").select("line_id").collect()}
    assert set(good) | set(bad) | headers == {r["line_id"] for r in lines.select("line_id").collect()}


def test_refresh_without_new_lines_writes_nothing(spark):
    readings = spark.createDataFrame([(1, 7, 2.0, "2025-03-01"), (2, 7, 4.0, "2025-03-01"), (3, 8, 1.0, "2025-03-02")],
                                     "line_id long, device_id long, reading double, day string")
    readings = readings.selectExpr("line_id", "device_id", "reading", "CAST(day AS date) AS event_day")
    summary = landing_readings.DailySummary(spark, work_path(spark, "summary-test"))
    assert summary.refresh(readings.where("line_id <> 2")) == 2
    assert summary.refresh(readings) == 1
    assert summary.refresh(readings) == 0
    got = {(r["device_id"], str(r["event_day"])): (r["readings"], r["avg_reading"], r["written_by"])
           for r in summary.table().collect()}
    assert got == {(7, "2025-03-01"): (2, 3.0, 2), (8, "2025-03-02"): (1, 1.0, 1)}


def test_no_line_before_the_cut(spark, data_root):
    """All days are written by the second run, though the first wrote nothing."""
    cut = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = landing_readings.refresh_daily_readings(spark, os.path.join(data_root, "sf0.001"), cut).collect()
    assert rows and {r["written_by"] for r in rows} == {2}
