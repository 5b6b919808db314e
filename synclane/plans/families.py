"""Item families: every item traced through its parents to the top."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.plans.catalog import ItemTables
from synclane.session import new_scratch

TOP, MISSING, CYCLE = "top", "missing", "cycle"


def trace_to_top(items: DataFrame, key: str = "item_id", parent: str = "item_parent") -> DataFrame:
    """``key``, ``root_id``, ``depth`` and ``ending`` of every item; keys must be unique and set.

    Each pass doubles the steps an item has climbed, by joining it to where its present ancestor has got to, so the number
    of passes is the logarithm of the longest chain.  Every chain passes through all lesser depths; a pass in
    which no item arrives therefore leaves only items whose walk never ends.
    """
    spark = items.sparkSession
    work = new_scratch(spark, "families")
    above = items.select(F.col(key).alias("at"))
    climbed = items.select(F.col(key).alias("id"), F.col(parent).alias("parent")).join(
        above, F.col("parent") == F.col("at"), "left").select(
        "id", F.coalesce("at", "id").alias("at"), F.col("at").isNotNull().cast("int").alias("depth"),
        F.when(F.col("parent").isNull(), TOP).when(F.col("at").isNull(), MISSING).alias("ending"))
    waiting, step = None, 0
    while True:
        path = f"{work}/step={step}"
        climbed.write.parquet(path)
        climbed = spark.read.parquet(path)
        still = climbed.where("ending IS NULL").count()
        if still in (0, waiting):
            break
        waiting, step = still, step + 1
        ahead = climbed.select(F.col("id").alias("at"), F.struct("at", "depth", "ending").alias("next"))
        moved = climbed.where("ending IS NULL").join(ahead, "at").select(
            "id", "next.at", (F.col("depth") + F.col("next.depth")).alias("depth"), "next.ending")
        climbed = climbed.where("ending IS NOT NULL").unionByName(moved)
    arrived = F.col("ending").isNotNull()
    return climbed.select(F.col("id").alias(key), F.when(arrived, F.col("at")).alias("root_id"),
                          F.when(arrived, F.col("depth")).alias("depth"), F.coalesce("ending", F.lit(CYCLE)).alias("ending"))


def resolve_item_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top of every item's family, and whether its grandparent column agrees with its parent's parent."""
    items = ItemTables(spark, base_dir).source().select("item_id", "item_parent", "item_grandparent")
    parents = items.select(F.col("item_id").alias("item_parent"), F.col("item_parent").alias("above_parent"))
    agrees = items.join(parents, "item_parent", "left").select(
        "item_id", (F.col("item_grandparent") == F.col("above_parent")).alias("grandparent_agrees"))
    return trace_to_top(items).join(agrees, "item_id").select("item_id", "root_id", "depth", "ending", "grandparent_agrees")
