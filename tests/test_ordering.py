"""Positions over a wide table that outgrows one sample of the range shuffle."""

from pyspark.sql import functions as F

from synclane.operators.ordering import index_in_order, page, split_halves


def _wide(spark, rows=20_011):
    return spark.range(rows).select(
        F.lpad(((F.col("id") * 7919) % rows).cast("string"), 12, "0").alias("item_id"),
        *[F.sha2((F.col("id") + i).cast("string"), 256).alias(f"c{i}") for i in range(12)]).repartition(6)


def test_positions_follow_the_key(spark):
    found = index_in_order(_wide(spark), "item_id", partitions=8)
    assert found.where(F.col("position") != F.col("item_id").cast("long")).count() == 0
    assert found.select("position").distinct().count() == 20_011


def test_halves(spark):
    sizes = {r[0]: r[1] for r in split_halves(_wide(spark), "item_id").groupBy("route_group").count().collect()}
    assert sizes == {"item_group": 10_005, "manual-item-group": 10_006}


def test_deep_page(spark):
    rows = page(_wide(spark), "item_id", 1000, 15).collect()
    assert [(int(r["item_id"]), r["position"]) for r in rows] == [(p, p) for p in range(15_000, 15_015)]
