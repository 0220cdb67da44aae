"""Matching profiles: measured on held-out pairs, and what grouping must never do."""

import os

import pytest

from driftwood.operators import matching
from driftwood.plans import owner_profiles
from driftwood.session import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shares_on_pairs_kept_out_of_learning(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    profiles, labels = read_table(spark, tables, "owner_profiles"), read_table(spark, tables, "match_labels")
    groups, report = owner_profiles.group_profiles(profiles, labels)
    assert report["same"] > 10 and report["precision"] >= 0.95 and report["recall"] >= 0.75
    people = owner_profiles.master_records(profiles, groups).collect()
    placed = [i for person in people for i in person["profiles"]]
    assert len(placed) == len(set(placed)) == profiles.select("profile_id").distinct().count()
    assert all(person["person_id"] == min(person["profiles"]) for person in people)


def test_groups_form_around_one_row(spark):
    """A chain of matches does not join its two ends."""
    matches = spark.createDataFrame([(1, 2, 0.9), (2, 3, 0.9), (3, 4, 0.8), (4, 5, 0.9), (5, 6, 0.9), (8, 9, 0.7)],
                                    "a long, b long, score double")
    groups = {r["row"]: r["centre"] for r in matching.group_matches(matches).collect()}
    assert groups == {1: 2, 2: 2, 3: 2, 4: 5, 5: 5, 6: 5, 8: 8, 9: 8}


def test_judgements_that_teach_nothing(spark):
    labels = spark.createDataFrame([(1, 2, True), (2, 1, True), (3, 4, True), (4, 3, False), (5, 6, None), (7, 7, True)],
                                   "left_id long, right_id long, same boolean")
    assert [tuple(r) for r in matching.judged_pairs(labels, "left_id", "right_id", "same").collect()] == [(1, 2, True)]


def test_nothing_learnt_and_empty_table(spark, data_root):
    """Invented people; without judgements everyone stays on their own."""
    schema = read_table(spark, os.path.join(data_root, "sf0.001"), "owner_profiles").schema
    people = spark.createDataFrame([(7, "billing", "Ann Lee", " ", None, "", None), (9, "billing", "Ann Lee", None, "1-2", "X", None)],
                                   schema)
    labels = spark.createDataFrame([], "left_id long, right_id long, same boolean")
    groups, report = owner_profiles.group_profiles(people, labels)
    assert report["precision"] is None and sorted(map(tuple, groups.collect())) == [(7, 7), (9, 9)]
    records = owner_profiles.master_records(people, groups).orderBy("person_id").collect()
    assert [tuple(r)[2:] for r in records] == [("Ann Lee", None, None, None, None), ("Ann Lee", None, "12", "X", None)]
    assert owner_profiles.group_profiles(people.limit(0), labels)[0].count() == 0
