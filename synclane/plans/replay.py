"""Records that reader groups passed over, found from their consumption history and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import POSITION
from synclane.operators.clean import generated_id
from synclane.operators.records import accepted_only
from synclane.operators.sequences import max_before
from synclane.plans.catalog import ItemTables
from synclane.plans.consumption import history_positions, log_positions, next_offsets
from synclane.plans.streams import DRAIN_TIME
from synclane.session import new_scratch


def reading_states(accepted: DataFrame, consumed: DataFrame, log: DataFrame) -> DataFrame:
    """For every accepted position and group whose next offset lies above it, whether the group ``missed`` it.

    Groups are gathered per position first, so the log is joined once however many groups there are.
    """
    partition = ["topic", "partition"]
    ends = next_offsets(consumed, log_positions(log)).groupBy(*partition).agg(
        F.collect_list(F.struct("consumer_group", "next_offset")).alias("ends"))
    readers = history_positions(consumed).groupBy(*POSITION).agg(F.collect_set("consumer_group").alias("readers"))
    passed = F.filter("ends", lambda e: e["next_offset"] > F.col("offset"))
    rows = accepted.join(F.broadcast(ends), partition).join(readers, POSITION, "left").select(
        *POSITION, "timestamp", "readers", F.explode(passed).alias("end"))
    return rows.select(F.col("end.consumer_group").alias("consumer_group"), *POSITION, "timestamp",
                       (~F.coalesce(F.array_contains("readers", F.col("end.consumer_group")), F.lit(False))).alias("missed"))


def missed_ranges(states: DataFrame) -> DataFrame:
    """Missed records joined to ranges: those of one range have no consumed record between them.  Pass written ``states``."""
    groups = ["consumer_group", "topic", "partition"]
    marked = states.withColumn("read_offset", F.when(~F.col("missed"), F.col("offset")))
    after = max_before(marked, groups, "offset", "read_offset", "after").where("missed")
    return after.groupBy(*groups, "after").agg(
        F.min("offset").alias("from_offset"), F.max("offset").alias("to_offset"), F.count("*").alias("records"),
        F.min("timestamp").alias("oldest")).drop("after")


def replay_missed(consumed: DataFrame, decoded: DataFrame, log: DataFrame, history_path: str, states_path: str,
                  consumed_at: str) -> DataFrame:
    """Read the records again that groups passed over, append them to the history at ``history_path`` and return their ranges.

    ``decoded`` is the decoded log, of which each distinct accepted position counts once.  With the new rows in
    ``consumed``, a second run finds nothing.
    """
    spark = consumed.sparkSession
    path = f"{new_scratch(spark, 'accepted')}/records"  # read twice, so that the log is decoded once
    accepted_only(decoded).select(*POSITION, "timestamp", "item_id", "short_dsc", "status").dropDuplicates(POSITION).write.parquet(path)
    accepted = spark.read.parquet(path)
    reading_states(accepted.select(*POSITION, "timestamp"), consumed, log).write.parquet(states_path)
    states = spark.read.parquet(states_path)
    again = accepted.drop("timestamp").join(states.where("missed").select("consumer_group", *POSITION), POSITION)
    again.select(
        F.coalesce("item_id", F.expr(generated_id("item_id"))).alias("item_id"), "consumer_group",
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        "short_dsc", "status", F.lit(consumed_at).cast("timestamp_ntz").alias("consumed_at")).write.mode("append").parquet(history_path)
    return missed_ranges(states)


def replay_missed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reader group, the ranges of records it passed over; they are read again into a copy of its history."""
    t = ItemTables(spark, base_dir)
    work = new_scratch(spark, "replay")
    t.consumed().write.parquet(f"{work}/history")
    return replay_missed(t.consumed(), t.decoded(), t.messages(), f"{work}/history", f"{work}/states", DRAIN_TIME)
