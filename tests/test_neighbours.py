"""Neighbouring rows of keys that are cut into ranges."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftwood.operators.neighbours import with_neighbour
from driftwood.plans import replication


@pytest.fixture(scope="module")
def rows(spark):
    """One key with a third of all rows, gaps and ties in its positions, small keys, null keys and null positions."""
    numbers = spark.range(900)
    hot = numbers.where("id < 300").select(F.lit(1).alias("key"), F.expr("id * id div 7").alias("at"), "id")
    cold = numbers.where("id between 300 and 880").select((F.col("id") % 50 + 2).cast("int").alias("key"), F.col("id").alias("at"), "id")
    odd = spark.createDataFrame([(1, None, 901), (None, 5, 902), (None, 7, 903), (2, None, 904), (99, 1, 905)], "key int, at long, id long")
    same = numbers.where("id < 60").select(F.lit(98).alias("key"), F.lit(4).cast("long").alias("at"), (F.col("id") + 1000).alias("id"))
    value = F.when(F.col("id") % 5 > 0, F.col("id"))
    return hot.unionByName(cold).unionByName(odd).unionByName(same).withColumn("value", value)


@pytest.mark.parametrize("previous", [False, True])
@pytest.mark.parametrize("size", [7, 50, 10_000])
def test_same_as_one_window(rows, previous, size):
    got = with_neighbour(rows, "key", ["at", "id"], {"next_id": "id", "next_value": "value"}, previous, rows_per_range=size)
    move = F.lag if previous else F.lead
    whole = Window.partitionBy("key").orderBy("at", "id")
    want = rows.select("*", move("id").over(whole).alias("next_id"), move("value").over(whole).alias("next_value"))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_no_rows(rows):
    assert with_neighbour(rows.where("false"), "key", ["at"], {"next_id": "id"}).count() == 0


def test_history_of_a_record_with_most_changes(spark):
    image = "timestamp'2025-01-01' AS created_at, 'made up' AS title, 'open' AS status, 1L AS owner_id, 0.5D AS score"
    source = spark.sql(f"SELECT 1L AS record_id, {image}")
    changes = spark.range(1, 501).selectExpr(
        "if(id % 10 = 0, id, 1L) AS record_id", "id AS change_seq", "if(id % 7 = 0, 'D', 'U') AS op",
        "timestamp_seconds(id) AS changed_at", *image.split(", "))
    changes = changes.unionByName(changes.where("change_seq % 3 = 0"))      # repeated deliveries
    whole, cut = (replication.history(source, changes, size) for size in (10_000, 20))
    assert sorted(map(tuple, cut.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert cut.where("record_id = 1 AND is_current").count() == 1
