"""Undoing catalog changes, and undoing the undo."""

import os

import pytest

from driftwood.plans import catalog_recovery as recovery
from driftwood.session import work_path


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backup_brings_back_the_start(spark, data_root, scale):
    catalog, versions = recovery.read_catalog(spark, os.path.join(data_root, scale))
    bundles = recovery.plan_undo(catalog, versions, recovery.WRITER, recovery.AS_OF_MS)
    assert not bundles[recovery.PUT].isEmpty() and not bundles[recovery.DROP].isEmpty()
    log = recovery.UndoLog(spark, work_path(spark, "undo"))
    log.save(catalog, bundles)
    after = log.redo(catalog)
    again = log.redo(after)
    start = log.undo(after)
    for was, now, once, twice in zip(catalog, start, after, again):
        assert sorted(map(str, now.select(was.columns).collect())) == sorted(map(str, was.collect()))
        assert sorted(map(str, twice.select(was.columns).collect())) == sorted(map(str, once.select(was.columns).collect()))


def test_writer_without_changes(spark, data_root):
    catalog, versions = recovery.read_catalog(spark, os.path.join(data_root, "sf0.001"))
    log = recovery.UndoLog(spark, work_path(spark, "undo"))
    log.save(catalog, recovery.plan_undo(catalog, versions, "nobody", 0))
    assert log.redo(catalog) == catalog == log.undo(catalog)
