"""The log rewritten so that all records of an item lie in one partition.

Readers of such a topic see an item's changes in order, and applying them one after another gives the table that the sync makes
of the original log.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import ENVELOPE_COLUMNS, POSITION
from synclane.operators.ordering import index_in_order
from synclane.operators.sequences import max_before
from synclane.plans.catalog import ITEM_TOPIC, ItemTables
from synclane.plans.repair import named_records
from synclane.session import new_scratch

PARTITIONS = 12
#: Items with more than this part of a partition's fair share are placed one by one, so there are at most
#: PARTITIONS times its inverse of them.
BUSY_SHARE = 1 / 50


def item_partitions(records: DataFrame, partitions: int = PARTITIONS, key: str = "item_id") -> DataFrame:
    """``records`` with the ``new_partition`` of their item: by hash, but busy items go, largest first, where least is."""
    spark = records.sparkSession
    hashed = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    counts = records.groupBy(key).agg(F.count("*").alias("n"))
    least_busy = F.lit(records.count() / partitions * BUSY_SHARE)
    loads = dict(counts.where(F.col("n") <= least_busy).groupBy(hashed).agg(F.sum("n")).collect())
    free = [(loads.get(p, 0), p) for p in range(partitions)]
    heapq.heapify(free)
    placed = []
    for n, item in sorted(((r["n"], r[key]) for r in counts.where(F.col("n") > least_busy).collect()), reverse=True):
        load, partition = free[0]
        heapq.heapreplace(free, (load + n, partition))
        placed.append((item, partition))
    busy = spark.createDataFrame(placed, f"{key} string, busy_partition int")
    return records.join(F.broadcast(busy), key, "left").select(*records.columns, F.coalesce("busy_partition", hashed).alias("new_partition"))


def places_by_item(records: DataFrame, partitions: int = PARTITIONS, key: str = "item_id") -> DataFrame:
    """Place each record (distinct positions with ``timestamp`` and item) in the new topic.

    A record's turn is the earliest time of it and the item's later records in its old partition.  Turns never fall along
    a partition, and the last one belongs to the record the sync applies, so old partitions merge by time and both
    hold.  ``records`` is read several times, so pass a written table.
    """
    backwards = item_partitions(records, partitions, key).withColumn("back", -F.col("offset")).withColumn("early", -F.unix_micros("timestamp"))
    turns = max_before(backwards, [key, "topic", "partition"], "back", "early", "later")
    place = F.struct("new_partition", (-F.greatest("early", "later")).alias("turn"), *POSITION)
    ordered = index_in_order(turns.select(*POSITION, key, "new_partition", place.alias("place")), "place")
    starts = ordered.groupBy("new_partition").agg(F.min("position").alias("start"))
    return ordered.join(F.broadcast(starts), "new_partition").select(
        *POSITION, key, "new_partition", (F.col("position") - F.col("start")).alias("new_offset"))


def rekeyed_log(log: DataFrame, places: DataFrame, topic: str, key: str = "item_id") -> DataFrame:
    """The records at their new places, keyed by item; values and times are unchanged."""
    values = log.select(*POSITION, "value", "timestamp").dropDuplicates(POSITION)
    moved = values.join(places, POSITION).select(
        F.col(key).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"), "timestamp")
    return moved.select(*ENVELOPE_COLUMNS).repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")


def rekey_item_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the records the sync may apply to a topic keyed by item, and list where each one went."""
    t = ItemTables(spark, base_dir)
    work = new_scratch(spark, "rekeyed")
    named_records(t.messages(), t.contract).where("NOT refused").drop("refused").dropDuplicates(POSITION).write.parquet(f"{work}/records")
    places_by_item(spark.read.parquet(f"{work}/records")).write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    rekeyed_log(t.messages(), places, f"{ITEM_TOPIC}.by_item").write.parquet(f"{work}/topic")
    return places
