"""Items whose newest change the sync rejected: their current source rows are sent, so that the target catches up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import POSITION, Contract
from synclane.operators.clean import with_sink_fault
from synclane.operators.ordering import route_key, split_halves
from synclane.operators.records import decode_records, encode_records, strict_text_field
from synclane.plans.catalog import ITEM_TOPIC, ItemTables
from synclane.session import new_scratch
from synclane.sinks.topic import TopicSink, publish

_REFUSED = "coalesce(reject_reason, sink_reason) IS NOT NULL"


def named_records(log: DataFrame, contract: Contract, key: str = "item_id") -> DataFrame:
    """Position, time and item of the log records that name one, and whether the sync ``refused`` the record.

    A refused record names an item only if it is a JSON object by the strict standard.
    """
    judged = with_sink_fault(decode_records(log, contract, keep=[*POSITION, "timestamp", "value"]), contract)
    wire_name = next(f.wire_name for f in contract.fields if f.name == key)
    named = F.when(F.expr(_REFUSED), strict_text_field("value", wire_name)).otherwise(F.col(key))
    return judged.select(*POSITION, "timestamp", F.expr(_REFUSED).alias("refused"), named.alias(key)).where(F.col(key).isNotNull())


def items_behind(named: DataFrame, key: str = "item_id") -> DataFrame:
    """Items with refused records later than the record the sync applies, or with refused ones alone.

    ``named`` is read twice, so pass a written table.
    """
    tops = named.where("NOT refused").groupBy(key, "topic", "partition").agg(F.max(F.struct("offset", "timestamp")).alias("top"))
    applied = tops.groupBy(key).agg(F.max("top.timestamp").alias("applied"))
    lost = named.where("refused").dropDuplicates(POSITION).join(applied, key, "left").where("applied IS NULL OR timestamp > applied")
    return lost.groupBy(key).agg(F.count("*").alias("rejected"), F.max("timestamp").alias("last_rejected"))


def repairs(behind: DataFrame, source: DataFrame, contract: Contract, key: str = "item_id") -> DataFrame:
    """``outcome`` for each item behind, and the record to send.

    ``no_source``: the source lacks the item; ``refused``: the sync would reject its row again; else ``sent``.
    """
    # Spark takes a column of JSON for a short one, so without the hint it would broadcast a large source.
    encoded = encode_records(source, contract, keep_nulls=False).select(key, "value").hint("merge")
    rows = behind.join(encoded, key, "left")
    packed = rows.select(F.struct(*rows.columns).alias("item"), F.col("value").cast("binary").alias("value"))
    judged = with_sink_fault(decode_records(packed, contract, keep=["item"]), contract)
    outcome = F.when(F.col("item.value").isNull(), "no_source").when(F.expr(_REFUSED), "refused").otherwise("sent")
    return judged.select("item.*", outcome.alias("outcome")).select(
        *behind.columns, "outcome", F.when(F.col("outcome") == "sent", F.col("value")).alias("value"))


def send_repairs(repaired: DataFrame, sink: TopicSink, key: str = "item_id") -> int:
    """Append the records to send to the topic, keyed by reader group and item, and return how many there were."""
    sent = repaired.where("outcome = 'sent'").select(key, "value")
    if sent.isEmpty():
        return 0
    routed = split_halves(sent.hint("merge"), key).withColumn("key", route_key(F.col("route_group"), F.col(key)))
    return publish(routed.select("position", "key", "value"), sink)["sent"]


def repair_rejected_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose newest change was rejected, what can be done about each, and the source row sent to the topic."""
    t = ItemTables(spark, base_dir)
    work = new_scratch(spark, "repair")
    named_records(t.messages(), t.contract).write.parquet(f"{work}/named")
    behind = items_behind(spark.read.parquet(f"{work}/named"))
    repairs(behind, t.source(), t.contract).write.parquet(f"{work}/repairs")
    repaired = spark.read.parquet(f"{work}/repairs")
    send_repairs(repaired, TopicSink(ITEM_TOPIC, f"{work}/topic"))
    return repaired
