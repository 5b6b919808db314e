"""Health of the item log: keys that disagree with values, repeats, late and stale records,
items spread over partitions, change frequency and size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synclane.contract import POSITION
from synclane.functions.time import ntz_micros, seconds_between, utc_date
from synclane.session import scratch_root
from synclane.operators.ordering import FIRST_GROUP, SECOND_GROUP
from synclane.operators.records import accepted_only, decode_records
from synclane.operators.sequences import max_before
from synclane.operators.sketches import frequent_items
from synclane.plans.catalog import ItemTables

REDELIVERED_RECORDS_SQL = """
SELECT decode(key) AS key_text, md5(decode(value)) AS value_md5, count(*) AS rows,
       count(DISTINCT (topic, "partition", "offset")) AS positions,
       min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT topic) AS topics
FROM item_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""


def accepted_positions(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct log position the decoder accepted with an item key.

    Rows at the same position are copies of one record, so any copy represents it.
    """
    keyed = accepted_only(decoded).where(F.col("item_id").isNotNull())
    return keyed.select(*POSITION, *[c for c in columns if c not in POSITION]).dropDuplicates(POSITION)


def item_frequency(decoded: DataFrame) -> DataFrame:
    """Per item: distinct accepted positions, (topic, partition) pairs, first and last time.

    Grouping first by (item, topic, partition) lets the map side collapse a hot item's records
    before its single key is shuffled.
    """
    pos = accepted_positions(decoded, ["item_id", "timestamp"])
    per_part = pos.groupBy("item_id", "topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    return per_part.groupBy("item_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions"),
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))


def change_frequency_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted records per item, with the partitions they span and first and last times."""
    return item_frequency(ItemTables(spark, base_dir).decoded())


def key_partition_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose accepted records sit in two or more (topic, partition) pairs."""
    freq = item_frequency(ItemTables(spark, base_dir).decoded())
    return freq.where(F.col("partitions") >= 2).select(
        "item_id", F.col("partitions").alias("positions"), "records")


def hot_items_top(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The 20 items with most accepted records (ties by key) and their share of all of them."""
    freq = item_frequency(ItemTables(spark, base_dir).decoded())
    total = freq.agg(F.sum("records")).scalar()
    top = freq.orderBy(F.col("records").desc(), F.col("item_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("item_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "item_id", "records",
                      (F.col("records") / total).cast("double").alias("share"))


def key_value_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted keyed records whose key is not group, underscore, decoded item key."""
    decoded = accepted_only(ItemTables(spark, base_dir).decoded()).where(F.col("key_text").isNotNull())
    named = (F.col("key_text") == F.concat(F.lit(FIRST_GROUP + "_"), F.col("item_id"))) | \
            (F.col("key_text") == F.concat(F.lit(SECOND_GROUP + "_"), F.col("item_id")))
    return decoded.where(~F.coalesce(named, F.lit(False))).select(
        "topic", "partition", "offset", "key_text", "item_id")


def redelivered(log: DataFrame) -> DataFrame:
    """Groups of records with the same key and value bytes that occur more than once.

    Values are grouped by their MD5 and length rather than their bytes, so the shuffle carries
    16 bytes per record; repeats first collapse per position, so a large group of copies is
    reduced on the map side.
    """
    rows = log.where(F.col("value").isNotNull()).select(
        "key", F.md5("value").alias("value_md5"), F.length("value").alias("_len"), *POSITION)
    per_pos = rows.groupBy("key", "value_md5", "_len", *POSITION).agg(F.count(F.lit(1)).alias("n"))
    groups = per_pos.groupBy("key", "value_md5", "_len").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("positions"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.size(F.collect_set("topic")).cast("long").alias("topics"))
    return groups.where(F.col("rows") > 1).select(
        F.col("key").cast("string").alias("key_text"), "value_md5", "rows", "positions",
        "first_offset", "last_offset", "topics")


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the log holds more than once, as exact repeats or re-sends elsewhere."""
    return redelivered(ItemTables(spark, base_dir).messages())


def late_change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose time is older than a record earlier in the same partition."""
    t = ItemTables(spark, base_dir)
    decoded = decode_records(t.messages(), t.contract, keep=["topic", "partition", "offset", "timestamp"])
    scratch_root(decoded.sparkSession)
    pos = decoded.select(*POSITION, "timestamp", "item_id").dropDuplicates(POSITION).checkpoint(eager=True)
    with_max = max_before(pos, ["topic", "partition"], "offset", "timestamp", "max_earlier_timestamp")
    late = with_max.where(F.col("timestamp") < F.col("max_earlier_timestamp"))
    lag = seconds_between(F.unix_micros("max_earlier_timestamp"), F.unix_micros("timestamp"))
    return late.select("topic", "partition", "offset", "timestamp", "item_id", "max_earlier_timestamp",
                       lag.alias("lag_seconds"))


def stale_update_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted records carrying an older update time than an earlier record for the same item
    in the same partition; the sync still applies arrival order."""
    t = ItemTables(spark, base_dir)
    pos = accepted_positions(t.decoded(), ["item_id", "last_update_dte"])
    scratch_root(pos.sparkSession)
    pos = pos.where(F.col("last_update_dte").isNotNull()).checkpoint(eager=True)
    with_max = max_before(pos, ["topic", "partition", "item_id"], "offset", "last_update_dte",
                          "newest_earlier_update")
    stale = with_max.where(F.col("newest_earlier_update") > F.col("last_update_dte"))
    return stale.select("topic", "partition", "offset", "item_id", "last_update_dte", "newest_earlier_update")


# ---------------------------------------------------------------------------------------------
# Estimates


def approx_distinct_changed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changed items per topic and UTC day, estimated within about 1% (HyperLogLog++)."""
    keyed = accepted_only(ItemTables(spark, base_dir).decoded()).where(F.col("item_id").isNotNull())
    return keyed.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("item_id", 0.01).cast("double").alias("items_estimate"))


def approx_heavy_hitter_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items holding at least 1% of accepted records, from a bounded-memory summary."""
    keyed = accepted_only(ItemTables(spark, base_dir).decoded())
    return frequent_items(keyed.select("item_id"), "item_id", 0.01, error=0.001)


def value_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile value size in bytes per topic (rank error below 0.1%)."""
    log = ItemTables(spark, base_dir).messages().where(F.col("value").isNotNull())
    q = F.percentile_approx(F.octet_length("value").cast("double"), [0.5, 0.95, 0.99], 10000)
    agg = log.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def change_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of record time minus update time (read as UTC) per topic, in seconds."""
    decoded = accepted_only(ItemTables(spark, base_dir).decoded()).where(F.col("last_update_dte").isNotNull())
    latency = seconds_between(F.unix_micros("timestamp"), ntz_micros(F.col("last_update_dte")))
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], 10000)
    agg = decoded.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
