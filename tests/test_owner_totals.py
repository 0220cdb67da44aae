"""Totals per owner after every batch, whatever the order, repeats and stops."""

import os

import pytest
from pyspark.sql import functions as F

from driftwood.session import read_table, work_path
from driftwood.sources.load_log import LoadLog
from driftwood.streaming.owner_totals import TOTALS, OwnerTotals


def expected(source, changes):
    """Totals computed from scratch in plain Python."""
    state = {r["record_id"]: (-1, "I", r["owner_id"], r["score"]) for r in source.collect()}
    for r in changes:
        if r["change_seq"] > state.get(r["record_id"], (-2,))[0]:
            state[r["record_id"]] = (r["change_seq"], r["op"], r["owner_id"], r["score"])
    owners = {}
    for _, op, owner, score in state.values():
        if op != "D":
            owners.setdefault(owner, []).append(score)
    return {o: (len(s), sum(x is not None for x in s), sum(x or 0 for x in s)) for o, s in owners.items()}


def test_every_batch_leaves_right_totals(spark, data_root, monkeypatch):
    source, changes = (read_table(spark, os.path.join(data_root, "odd"), name) for name in ("record_source", "record_changes"))
    root = work_path(spark, "owner-totals-test")
    owners = OwnerTotals(spark, root)
    owners.load(source)
    owners.load(source)                                                  # a second start changes nothing
    seen = []
    for number, remainder in enumerate((2, 0, 1)):                       # later changes arrive before earlier ones
        batch = changes.where(F.pmod(F.hash("change_seq"), F.lit(3)) == remainder)
        batch = batch.unionByName(batch.limit(50))
        if number == 1:
            with monkeypatch.context() as stop:                          # written, but stopped before it was recorded
                stop.setattr(LoadLog, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    owners.apply(batch, number)
        owners.apply(batch, number)
        owners.apply(batch, number)                                      # the same batch again
        seen += batch.collect()
        want = expected(source, seen)
        got = {r["owner_id"]: (r["records"], r["scored"], r["avg_score"]) for r in owners.totals().collect()}
        assert got.keys() == want.keys()
        for owner, (records, scored, total) in want.items():
            assert got[owner][:2] == (records, scored)
            assert got[owner][2] == (pytest.approx(total / scored) if scored else None)


def test_a_batch_writes_only_its_owners(spark):
    """Rows made up for the test."""
    table = spark.createDataFrame([(1, 10, 0.1), (2, 10, 0.2), (3, 11, None), (4, 12, 5.0)], "record_id long, owner_id long, score double")
    columns = "change_seq long, record_id long, op string, owner_id long, score double"
    owners = OwnerTotals(spark, work_path(spark, "owner-totals-test"))
    owners.load(table)
    owners.apply(spark.createDataFrame([(7, 1, "U", 11, 0.1), (8, 2, "D", 10, 0.2)], columns), 0)
    owners.apply(spark.createDataFrame([(6, 2, "U", 12, 9.0)], columns), 1)     # older than the deletion
    assert sorted(map(tuple, owners.totals().collect())) == [(11, 2, 1, 0.1), (12, 1, 1, 5.0)]
    written = owners.log.read("totals", TOTALS).where("version >= 0")
    assert sorted(r["owner_id"] for r in written.collect()) == [10, 11]
