"""Copying pending files: real bytes, failures that stop nothing, and runs that may be repeated."""

import os

import pytest

from driftwood.plans import assets
from driftwood.session import read_table, work_path
from driftwood.sources.load_log import LoadLog


@pytest.fixture
def day(spark, data_root):
    """Pending assets, the listing and the files of the first store."""
    tables = os.path.join(data_root, "odd")
    return (assets.pending_window(read_table(spark, tables, "media_assets"), assets.RUN_DAY),
            read_table(spark, tables, "object_listing"), read_table(spark, tables, "source_files"))


def test_bytes_are_copied_once(spark, day):
    pending, listing, source = day
    store = assets.SecondStore(spark, work_path(spark, "store"))
    statuses = store.copy(*day).collect()
    copied = {r["dest_key"]: r["src_key"] for r in statuses if r["status"] == "copied"}
    held = {r["path"]: bytes(r["content"]) for r in source.collect()}
    assert copied and {r["path"]: bytes(r["content"]) for r in store.files().collect()} == {
        new: held[old] for new, old in copied.items()}
    again = {r["status"] for r in store.copy(*day).collect()}
    assert "copied" not in again and store.files().count() == len(copied)
    assert assets.write_back(pending, store.statuses().where("status = 'copied'")).where("dest_url IS NOT NULL").count() \
        == sum(r["status"] == "copied" for r in statuses)


def test_one_lost_file_and_a_stop_before_the_record(spark, day, monkeypatch):
    pending, listing, source = day
    store = assets.SecondStore(spark, work_path(spark, "store"))
    lost = assets.plan_copy(pending, listing).where("status = 'copied'").first()

    def stop(*args):
        raise RuntimeError("stopped before the record")

    with monkeypatch.context() as patch:
        patch.setattr(LoadLog, "record", stop)
        with pytest.raises(RuntimeError):
            store.copy(*day)
    assert store.files().count() == 0
    statuses = {r["id"]: r["status"] for r in store.copy(pending, listing, source.where(source.path != lost["src_key"])).collect()}
    assert statuses[lost["id"]] == "failed" and "copied" in statuses.values()
    assert {r["id"]: r["status"] for r in store.copy(*day).collect() if r["status"] == "copied"} == {lost["id"]: "copied"}
