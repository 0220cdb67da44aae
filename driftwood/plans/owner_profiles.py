"""One master record for each person that several systems keep profiles of.

Names come misspelt, shortened to an initial or turned around, contact data is missing or
outdated, and relatives share a family name, a town and often a phone.  What tells two
people apart is learned from pairs that were judged by hand.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import matching
from driftwood.session import cut_lineage, read_table

log = logging.getLogger(__name__)

# Profiles are merged from this score on.
SCORE = 0.7
# Birth dates this many days apart are taken for slips of the pen.
DAYS_APART = 15
FEATURES = ("email_same", "email_differs", "phone_same", "phone_differs", "town_same", "town_differs",
            "birth_same", "birth_near", "birth_differs", "family_same", "family_near", "given_same", "given_near",
            "given_initial", "given_differs")


def filled(value: Column) -> Column:
    """``value`` without blanks around it; null if nothing is left."""
    return F.nullif(F.trim(value), F.lit(""))


def comparable(profiles: DataFrame) -> DataFrame:
    """``profile_id`` with names taken apart and contact data in one spelling each."""
    name = F.regexp_replace(F.lower(F.trim("full_name")), r"\s+", " ")
    turned = F.contains(name, F.lit(","))
    family = F.when(turned, F.trim(F.substring_index(name, ",", 1))).otherwise(F.regexp_replace(name, r"^\S+ ?", ""))
    given = F.when(turned, F.trim(F.substring_index(name, ",", -1))).otherwise(F.substring_index(name, " ", 1))
    return profiles.select(
        "profile_id", F.coalesce(family, F.lit("")).alias("family"),
        F.coalesce(F.regexp_replace(given, r"\.", ""), F.lit("")).alias("given"),
        F.lower(filled(F.col("email"))).alias("email"), filled(F.regexp_replace("phone", r"[^0-9]", "")).alias("phone"),
        F.lower(filled(F.col("town"))).alias("town"), F.col("birth_date").alias("birth"))


def blocks() -> list[Column]:
    """What two profiles of one person nearly always share one of."""
    initial, birth = F.substring("given", 1, 1), F.col("birth").cast("string")
    return [F.col("email"), F.concat("phone", initial), F.concat(birth, initial),
            F.concat(birth, F.substring("family", 1, 3)), F.concat_ws(" ", "family", initial, F.nullif("town", F.lit("")))]


def compare(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """``pairs`` with :data:`FEATURES`, each 0 or 1, from comparing the two profiles."""
    sides = [people.select(F.struct(*people.columns).alias(side), F.col("profile_id").alias(key))
             for side, key in (("x", "a"), ("y", "b"))]
    x, y = F.col("x"), F.col("y")
    same = {name: x[name] == y[name] for name in people.columns}
    edits = {name: F.levenshtein(x[name], y[name]) for name in ("family", "given")}
    days = F.abs(F.datediff(x["birth"], y["birth"]))
    short = F.least(F.length(x["given"]), F.length(y["given"])) == 1
    initials = F.substring(x["given"], 1, 1) == F.substring(y["given"], 1, 1)
    found = {f"{name}_same": same[name] for name in ("email", "phone", "town", "birth", "family")}
    found |= {f"{name}_differs": ~same[name] for name in ("email", "phone", "town")}
    found |= {
        "birth_near": ~same["birth"] & (days <= DAYS_APART), "birth_differs": days > DAYS_APART,
        "family_near": edits["family"].between(1, 2),
        "given_same": same["given"] & ~short, "given_initial": short & initials,
        "given_near": ~short & edits["given"].between(1, 2) & (edits["given"] * 3 <= F.length(x["given"])),
    }
    found["given_differs"] = ~(found["given_same"] | found["given_initial"] | found["given_near"])
    features = [F.coalesce(found[name], F.lit(False)).cast("double").alias(name) for name in FEATURES]
    return pairs.join(sides[0], "a").join(sides[1], "b").select(*pairs.columns, *features)


def held_out() -> Column:
    """Whether a judged pair is kept for measuring, never for learning: one in four."""
    return F.crc32(F.concat_ws(":", "a", "b")) % 4 == 0


def group_profiles(profiles: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict]:
    """``profile_id`` and ``person_id`` of every profile, and the shares on held-out pairs.

    A person's number is their smallest ``profile_id``.  Without pairs judged both ways
    nothing can be learned and every profile is a person.
    """
    people = cut_lineage(comparable(profiles), profiles.sparkSession, "profiles")
    judged = matching.judged_pairs(labels, "left_id", "right_id", "same")
    model = matching.learn(compare(judged.where(~held_out()), people), FEATURES)
    pairs = matching.candidate_pairs(people, "profile_id", blocks())
    scored = matching.score(compare(pairs, people), FEATURES, model)
    centres = matching.group_matches(scored.where(F.col("score") >= SCORE))
    number = centres.groupBy("centre").agg(F.min("row").alias("person_id"))
    placed = centres.join(number, "centre").select(F.col("row").alias("profile_id"), "person_id")
    groups = cut_lineage(people.select("profile_id").distinct().join(placed, "profile_id", "left")
                         .select("profile_id", F.coalesce("person_id", "profile_id").alias("person_id")),
                         profiles.sparkSession, "people")
    report = matching.shares(groups, judged.where(held_out()))
    log.info("profiles grouped; on held-out pairs: %s", report)
    return groups, report


def master_records(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per person with their profiles and the value most of these hold of each field.

    Ties go to the smaller value.  Of names, the fullest wins: no initials, then the longest.
    """
    name = filled(F.col("full_name"))
    fullest = F.struct(~name.rlike(r"(^|\s)\S\.?(\s|$)"), F.length(F.regexp_replace(name, r"[\s,]+", "")), name)
    values = profiles.select(
        "profile_id", F.when(name.isNotNull(), F.col("full_name")).alias("full_name"),
        F.when(name.isNotNull(), fullest).alias("fullest"), F.lower(filled(F.col("email"))).alias("email"),
        filled(F.regexp_replace("phone", r"[^0-9]", "")).alias("phone"),
        F.when(filled(F.col("town")).isNotNull(), F.col("town")).alias("town"), "birth_date")
    return (values.join(groups, "profile_id").groupBy("person_id")
            .agg(F.array_sort(F.collect_set("profile_id")).alias("profiles"), F.max_by("full_name", "fullest").alias("full_name"),
                 *[F.mode(field, True).alias(field) for field in ("email", "phone", "town", "birth_date")]))


def find_matching_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every profile with the number of the person it describes."""
    return group_profiles(read_table(spark, tables, "owner_profiles"), read_table(spark, tables, "match_labels"))[0]


def merge_owner_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """All profiles merged into one master record per person."""
    profiles = read_table(spark, tables, "owner_profiles")
    groups, _ = group_profiles(profiles, read_table(spark, tables, "match_labels"))
    return cut_lineage(master_records(profiles, groups), spark, "master-records")
