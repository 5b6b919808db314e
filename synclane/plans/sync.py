"""Topic-to-table sync in batch: decode, drop bad records, fill defaults, conform, keep each key's
latest record and upsert it into the target.

The same transformation serves the streaming sync (one call per micro-batch) and the batch
jobs below, which apply the whole log at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import POSITION, Contract
from synclane.functions.values import differing_columns
from synclane.operators.clean import apply_defaults, conform_to_sink, with_sink_fault
from synclane.operators.merge import highest_per_partition, latest_per_key, upsert
from synclane.operators.records import accepted_only, decode_records, fence
from synclane.plans.catalog import ItemTables
from synclane.session import new_scratch

# The batch time used for missing times by the jobs over a dataset folder: the end of the change
# log's period, so that reruns give the same rows.
SYNC_AS_OF = "2026-11-01 00:00:00"


def change_candidates(decoded: DataFrame, contract: Contract,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Records the sync may apply: decoded, defaulted and within the target's column limits."""
    filled = apply_defaults(accepted_only(decoded), contract, as_of)
    return fence(conform_to_sink(filled, contract))


def latest_changes(envelope: DataFrame, contract: Contract,
                   as_of: dt.datetime | str | None = None) -> DataFrame:
    """One winning record per key, with its log position and the contract's columns."""
    cands = change_candidates(decode_records(envelope, contract), contract, as_of)
    return latest_per_key(cands, contract.key)


def mergeable_changes(envelope: DataFrame, contract: Contract,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """What a :class:`synclane.sinks.tables.KeyedTable` merges: each key's highest record of every log partition."""
    return highest_per_partition(change_candidates(decode_records(envelope, contract), contract, as_of), contract.key)


def sync_changes(envelope: DataFrame, target: DataFrame, contract: Contract,
                 as_of: dt.datetime | str | None = None, mark: str | None = None) -> DataFrame:
    """The target after the log records in ``envelope`` are applied in arrival order."""
    winners = latest_changes(envelope, contract, as_of).select(*contract.names)
    return upsert(target.select(*contract.names), winners, contract.key, mark)


def rejected_records(decoded: DataFrame, contract: Contract) -> DataFrame:
    """Records the sync refuses, with the decoder's or the target's reason."""
    judged = with_sink_fault(decoded, contract)
    reason = F.coalesce(F.col("reject_reason"), F.col("sink_reason"))
    return judged.where(reason.isNotNull()).withColumn("reject_reason", reason)


# ---------------------------------------------------------------------------------------------
# Jobs over a dataset folder


def decode_change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log record with its typed item columns and, when refused, the reason."""
    t = ItemTables(spark, base_dir)
    return t.decoded().drop("key", "_too_wide")


def reject_change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: every log record the decoder or the target's limits refuse, with the reason.

    The rows are written to a quarantine table and read back from it.
    """
    t = ItemTables(spark, base_dir)
    decoded = decode_records(t.messages(), t.contract, keep=["topic", "partition", "offset", "timestamp",
                                                            "key", "value"])
    rows = rejected_records(decoded, t.contract).select(
        "topic", "partition", "offset", "timestamp", "key_text",
        F.col("value").cast("string").alias("value_text"), "reject_reason")
    path = new_scratch(spark, "quarantine")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reject_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per topic, partition and reason, next to the partition's record count."""
    t = ItemTables(spark, base_dir)
    rejected = rejected_records(t.decoded(), t.contract)
    counts = rejected.groupBy("topic", "partition", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    totals = t.messages().groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("total_records"))
    return counts.join(totals, ["topic", "partition"]).select(
        "topic", "partition", "reject_reason", "rejected", "total_records")


def fill_item_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted log records with the contract's defaults filled in."""
    t = ItemTables(spark, base_dir)
    filled = apply_defaults(accepted_only(t.decoded()), t.contract, SYNC_AS_OF)
    return filled.drop("reject_reason", "reject_fields", "_too_wide", "key")


def conform_items_to_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defaulted records cast to the target's types; records it would refuse are dropped."""
    t = ItemTables(spark, base_dir)
    cands = change_candidates(t.decoded(), t.contract, SYNC_AS_OF)
    return cands.drop("reject_reason", "reject_fields", "key")


def latest_change_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item the log names, the record the sync applies and how many records competed."""
    t = ItemTables(spark, base_dir)
    cands = change_candidates(
        decode_records(t.messages(), t.contract).where(F.col("item_id").isNotNull()), t.contract, SYNC_AS_OF)
    # One narrow pass: the highest offset of each log partition, then the latest of those by time.
    records = cands.groupBy("item_id", *POSITION).agg(F.max("timestamp").alias("timestamp"))
    tops = records.groupBy("item_id", "topic", "partition").agg(
        F.max(F.struct("offset", "timestamp")).alias("top"), F.count(F.lit(1)).alias("candidates"))
    latest = tops.groupBy("item_id").agg(
        F.max(F.struct("top.timestamp", "topic", "partition", "top.offset")).alias("win"), F.sum("candidates").alias("candidates"))
    return latest.select("item_id", "win.topic", "win.partition", "win.offset", "win.timestamp", "candidates")


def sync_changes_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target table after the whole log is applied to it."""
    t = ItemTables(spark, base_dir)
    return sync_changes(t.messages(), t.sink(), t.contract, SYNC_AS_OF)


def flagged_deleted_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synced rows marked deleted (``action_ind = 'D'``), which the sync keeps as data."""
    t = ItemTables(spark, base_dir)
    synced = sync_changes(t.messages(), t.sink(), t.contract, SYNC_AS_OF, mark="from_log")
    return synced.where(F.col("action_ind") == "D").select("item_id", "status", "last_update_dte", "from_log")


def sync_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run: per key of the synced table, whether the sync inserts, replaces, keeps or leaves it
    equal.  Nothing is written."""
    t = ItemTables(spark, base_dir)
    contract = t.contract
    winners = latest_changes(t.messages(), contract, SYNC_AS_OF).select(*contract.names)
    sink = t.sink()
    w = winners.select(*[F.col(c).alias(f"w_{c}") for c in contract.names])
    joined = sink.join(w, sink["item_id"] == w["w_item_id"], "full_outer")
    same = F.size(differing_columns([(c, F.col(c), F.col(f"w_{c}")) for c in contract.names])) == 0
    action = (F.when(F.col("item_id").isNull(), F.lit("insert"))
              .when(F.col("w_item_id").isNull(), F.lit("keep"))
              .when(same, F.lit("same"))
              .otherwise(F.lit("replace")))
    return joined.select(F.coalesce(F.col("item_id"), F.col("w_item_id")).alias("item_id"), action.alias("action"))


def upsert_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target after the source table is upserted straight into it (no defaults)."""
    t = ItemTables(spark, base_dir)
    return upsert(t.sink(), t.source(), t.contract.key)
