"""What changes did: which columns each one altered, which newest changes were lost, and what records carry that the
contract does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import POSITION, Contract
from synclane.functions.values import differing_columns
from synclane.operators.clean import require_key, with_sink_fault
from synclane.operators.ordering import index_in_order
from synclane.operators.records import accepted_only, decode_records, object_fields
from synclane.operators.sequences import max_before
from synclane.plans.catalog import ITEM_TOPIC, ItemTables
from synclane.session import new_scratch
from synclane.sinks.topic import TopicSink, publish


def changed_columns(decoded: DataFrame, contract: Contract) -> DataFrame:
    """``changed`` of each accepted record against the record before it for the same key in its log partition.

    ``decoded`` is read several times, so pass a written table.  Only positions and keys are put in order; the values
    are then joined by position, so a key with very many records needs no large group.
    """
    accepted = require_key(accepted_only(decoded), contract.key)
    keys = [*contract.key, "topic", "partition"]
    places = max_before(accepted.select(*keys, "offset").distinct(), keys, "offset", "offset", "previous_offset")
    rows = accepted.select(*POSITION, *contract.names).dropDuplicates(POSITION)
    before = rows.select("topic", "partition", F.col("offset").alias("previous_offset"), F.struct(*contract.names).alias("_old"))
    pairs = rows.join(places.where("previous_offset IS NOT NULL").select(*POSITION, "previous_offset"), POSITION).join(
        before, ["topic", "partition", "previous_offset"])
    changed = differing_columns([(c, F.col(c), F.col("_old")[c]) for c in contract.names])
    return pairs.select(*POSITION, *contract.key, "previous_offset", changed.alias("changed"))


def diff_item_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each change record with an earlier one of its item in the same log partition, the columns it changed."""
    t = ItemTables(spark, base_dir)
    path = f"{new_scratch(spark, 'decoded')}/rows"
    t.decoded().write.parquet(path)
    return changed_columns(spark.read.parquet(path), t.contract)


def overwritten_updates(log: DataFrame, contract: Contract, updated: str = "last_update_dte", key: str = "item_id") -> DataFrame:
    """Keys whose newest change, by the ``updated`` time it carries, loses to an older one in the sync, and its position.

    The sync keeps the highest offset of each log partition and of those the latest record time; both that record and the
    newest change are maxima, so a key with very many records is reduced before it is shuffled.
    """
    judged = with_sink_fault(accepted_only(decode_records(log, contract)), contract)
    changes = judged.where(f"sink_reason IS NULL AND {key} IS NOT NULL").select(key, *POSITION, "timestamp", F.col(updated).alias("at"))
    newest = F.max(F.struct("at", "timestamp", *POSITION))
    tops = changes.groupBy(key, "topic", "partition").agg(
        F.max(F.struct("offset", "timestamp", "at")).alias("top"), newest.alias("newest"))
    ends = tops.groupBy(key).agg(
        F.max(F.struct("top.timestamp", "topic", "partition", "top.at")).alias("kept"), F.max("newest").alias("newest"))
    return ends.where("kept.at < newest.at").select(
        key, F.col("kept.at").alias("kept_update"), F.col("newest.at").alias("newest_update"), *(f"newest.{c}" for c in POSITION))


def restore_newest_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose newest change the sync overwrites with an older one; the newest change is sent to the topic again."""
    t = ItemTables(spark, base_dir)
    log = t.messages()
    texts = log.select(*POSITION, F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("value_text"))
    path = f"{new_scratch(spark, 'restored')}/rows"
    (overwritten_updates(log, t.contract).join(texts, POSITION).dropDuplicates(["item_id"])
     .select("item_id", "kept_update", "newest_update", *POSITION, "key_text", "value_text").write.parquet(path))
    lost = spark.read.parquet(path)
    records = index_in_order(lost.select("item_id", "key_text", "value_text"), "item_id")
    publish(records.select("position", F.col("key_text").alias("key"), F.col("value_text").alias("value")),
            TopicSink(ITEM_TOPIC, f"{new_scratch(spark, 'topic')}/log"))
    return lost


def undeclared_fields(log: DataFrame, contract: Contract) -> DataFrame:
    """Field names in accepted records that the contract does not have, how many records carry each, and since when."""
    accepted = accepted_only(decode_records(log, contract, keep=[*POSITION, "timestamp", "value"]))
    known = F.lit([f.wire_name for f in contract.fields])
    found = accepted.select(*POSITION, "timestamp", F.array_except(object_fields("value"), known).alias("names"))
    names = found.where(F.size("names") > 0).dropDuplicates(POSITION).select("timestamp", F.explode("names").alias("field_name"))
    counts = names.groupBy("field_name").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    near = F.get(F.filter(known, lambda n: F.lower(n) == F.lower("field_name")), F.lit(0))
    return counts.select("field_name", near.alias("near_name"), "records", "first_seen", "last_seen")


def undeclared_wire_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that log records carry and the sync silently ignores, with the declared name they may have meant."""
    t = ItemTables(spark, base_dir)
    return undeclared_fields(t.messages(), t.contract)
