"""Reader groups against the log: positions, lag, backlog and checks of the consumption history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import POSITION
from synclane.operators.records import accepted_only
from synclane.plans.catalog import ItemTables
from synclane.plans.sync import rejected_records

CONSUMER_LAG_SQL = """
WITH pos AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM item_messages GROUP BY ALL),
parts AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM pos GROUP BY ALL),
groups AS (SELECT DISTINCT consumer_group FROM item_consumed),
nxt AS (SELECT c.consumer_group, c.kafka_topic AS topic, c.kafka_partition AS "partition", max(c.kafka_offset) + 1 AS next_offset
        FROM item_consumed c JOIN pos p ON p.topic = c.kafka_topic AND p."partition" = c.kafka_partition AND p."offset" = c.kafka_offset
        GROUP BY ALL),
combos AS (SELECT g.consumer_group, p.topic, p."partition", p.log_end, n.next_offset FROM groups g CROSS JOIN parts p
           LEFT JOIN nxt n ON n.consumer_group = g.consumer_group AND n.topic = p.topic AND n."partition" = p."partition")
SELECT c.consumer_group, c.topic, c."partition", c.next_offset, c.log_end,
       count(p."offset") AS lag, min(p.ts) AS oldest_unread
FROM combos c LEFT JOIN pos p ON p.topic = c.topic AND p."partition" = c."partition"
     AND p."offset" >= coalesce(c.next_offset, -9223372036854775808)
GROUP BY ALL
"""

UNCONSUMED_BACKLOG_PER_GROUP_SQL = f"""
SELECT consumer_group, sum(lag) AS backlog, count(*) FILTER (WHERE lag > 0) AS partitions_behind,
       min(oldest_unread) AS oldest_unread
FROM ({CONSUMER_LAG_SQL}) GROUP BY consumer_group
"""

DUPLICATE_CONSUMPTION_SQL = """
SELECT consumer_group, kafka_topic, kafka_partition, kafka_offset, count(*) AS copies,
       min(consumed_at) AS first_at, max(consumed_at) AS last_at, count(DISTINCT item_id) AS items
FROM item_consumed WHERE kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_CONSUMPTION_ROWS_SQL = """
SELECT c.*, CASE WHEN c.kafka_partition IS NULL OR c.kafka_offset IS NULL THEN 'no_position' ELSE 'not_in_log' END AS reason
FROM item_consumed c
WHERE c.kafka_partition IS NULL OR c.kafka_offset IS NULL OR NOT EXISTS (
  SELECT 1 FROM item_messages m WHERE m.topic = c.kafka_topic AND m."partition" = c.kafka_partition AND m."offset" = c.kafka_offset)
"""


def log_positions(log: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset) with its record time."""
    return log.groupBy(*POSITION).agg(F.min("timestamp").alias("timestamp"))


def history_positions(consumed: DataFrame) -> DataFrame:
    """History rows with a position, renamed to the log's position columns."""
    return consumed.where(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()).select(
        "consumer_group", F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"))


def next_offsets(consumed: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group and (topic, partition): one past the greatest consumed offset the log holds."""
    held = history_positions(consumed).join(positions.select(*POSITION), POSITION, "left_semi")
    return held.groupBy("consumer_group", "topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"))


def consumer_lag(consumed: DataFrame, log: DataFrame) -> DataFrame:
    """Per reader group and log partition: next offset, log end, unread records and the oldest."""
    positions = log_positions(log)
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    groups = consumed.agg(F.collect_set("consumer_group")).scalar()
    combos = ends.select("topic", "partition", "log_end", F.explode(groups).alias("consumer_group"))
    combos = combos.join(next_offsets(consumed, positions), ["consumer_group", "topic", "partition"], "left")
    # Groups' next offsets cut each log partition into stretches.  A record is counted once, in its stretch;
    # a group has not read the stretches from its next offset on.
    at = ["topic", "partition"]
    cuts = combos.groupBy(*at).agg(F.sort_array(F.collect_set("next_offset")).alias("cuts"))
    stretch = F.size(F.filter("cuts", lambda c: c <= F.col("offset")))
    counts = positions.join(cuts, at).groupBy(*at, stretch.alias("stretch")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("oldest"))
    first = combos.join(cuts, at).select("consumer_group", *at, F.coalesce(
        F.array_position("cuts", F.col("next_offset")), F.lit(0)).alias("first"))
    lag = first.join(counts, at).where(F.col("stretch") >= F.col("first")).groupBy("consumer_group", *at).agg(
        F.sum("records").alias("lag"), F.min("oldest").alias("oldest_unread"))
    out = combos.join(lag, ["consumer_group", "topic", "partition"], "left")
    return out.select("consumer_group", "topic", "partition", "next_offset", "log_end",
                      F.coalesce("lag", F.lit(0).cast("long")).alias("lag"), "oldest_unread")


def consumer_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each reader group is behind in each topic partition."""
    t = ItemTables(spark, base_dir)
    return consumer_lag(t.consumed(), t.messages())


def unconsumed_backlog_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reader group's unread backlog over all partitions."""
    lag = consumer_lag_job(spark, base_dir)
    return lag.groupBy("consumer_group").agg(
        F.sum("lag").alias("backlog"), F.count_if(F.col("lag") > 0).alias("partitions_behind"),
        F.min("oldest_unread").alias("oldest_unread"))


def duplicate_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records a reader group consumed more than once."""
    c = ItemTables(spark, base_dir).consumed()
    keys = ["consumer_group", "kafka_topic", "kafka_partition", "kafka_offset"]
    dup = c.where(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min("consumed_at").alias("first_at"),
        F.max("consumed_at").alias("last_at"), F.count_distinct("item_id").alias("items"))
    return dup.where(F.col("copies") > 1)


def orphan_consumption_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows that point at no record of the log, with the reason."""
    t = ItemTables(spark, base_dir)
    c = t.consumed()
    held = (t.messages().select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                                F.col("offset").alias("kafka_offset")).distinct().withColumn("_held", F.lit(True)))
    joined = c.join(held, ["kafka_topic", "kafka_partition", "kafka_offset"], "left")
    reason = (F.when(F.col("kafka_partition").isNull() | F.col("kafka_offset").isNull(), F.lit("no_position"))
              .when(F.col("_held").isNull(), F.lit("not_in_log")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*c.columns, "reason")


def consumed_but_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows for records the sync refuses, with the refusal reason."""
    t = ItemTables(spark, base_dir)
    rejected = (rejected_records(t.decoded(), t.contract).select(*POSITION, "reject_reason")
                .dropDuplicates(POSITION)
                .select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                        F.col("offset").alias("kafka_offset"), "reject_reason"))
    joined = t.consumed().join(rejected, ["kafka_topic", "kafka_partition", "kafka_offset"])
    return joined.select("item_id", "consumer_group", "kafka_topic", "kafka_partition", "kafka_offset",
                         "consumed_at", "reject_reason")


def history_record_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose item, description or status differ from the record they point at."""
    t = ItemTables(spark, base_dir)
    records = (accepted_only(t.decoded()).select(*POSITION, "item_id", "short_dsc", "status")
               .dropDuplicates(POSITION)
               .select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                       F.col("offset").alias("kafka_offset"), F.col("item_id").alias("d_item_id"),
                       F.col("short_dsc").alias("d_short_dsc"), F.col("status").alias("d_status")))
    joined = t.consumed().join(records, ["kafka_topic", "kafka_partition", "kafka_offset"])
    item_differs = F.col("d_item_id").isNotNull() & ~F.col("item_id").eqNullSafe(F.col("d_item_id"))
    field = F.array_compact(F.array(
        F.when(item_differs, F.lit("item_id")),
        F.when(~F.col("short_dsc").eqNullSafe(F.col("d_short_dsc")), F.lit("short_dsc")),
        F.when(~F.col("status").eqNullSafe(F.col("d_status")), F.lit("status"))))
    out = joined.select("consumer_group", "kafka_topic", "kafka_partition", "kafka_offset", "item_id",
                        field.alias("field"))
    return out.where(F.size("field") > 0)


def approx_distinct_consumed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct items each reader group consumed, estimated within about 1% (HyperLogLog++)."""
    c = ItemTables(spark, base_dir).consumed()
    return c.groupBy("consumer_group").agg(
        F.approx_count_distinct("item_id", 0.01).cast("double").alias("items_estimate"))
