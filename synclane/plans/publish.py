"""Table-to-topic publishing: keyed records split between two reader groups, and unkeyed
snapshots with every field written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import ENVELOPE_SCHEMA, Contract
from synclane.functions.values import differing_columns
from synclane.operators.clean import normalize_source, require_key
from synclane.operators.ordering import FIRST_GROUP, SECOND_GROUP, first_n, number_rows, route_group, route_key, split_halves
from synclane.operators.records import decode_records, encode_records
from synclane.plans.catalog import ITEM_TOPIC, ItemTables
from synclane.plans.reconcile import reconcile
from synclane.session import new_scratch
from synclane.sinks.topic import TopicSink, publish

SPLIT_ITEMS_HALVES_SQL = """
SELECT item_id, position,
       CASE WHEN position < (count(*) OVER ()) // 2 THEN 'item_group' ELSE 'manual-item-group' END AS route_group
FROM (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS position FROM item_source WHERE item_id IS NOT NULL)
"""


@dataclass
class Published:
    """Records of one publish and the counts measured while writing them."""

    records: DataFrame
    summary: dict


def keyed_records(rows: DataFrame, contract: Contract, key: str = "item_id", limit: int | None = None) -> DataFrame:
    """Number keyed rows in key order, split them into halves and build key and JSON value."""
    keyed = require_key(rows, [key])
    if limit is None:
        routed = split_halves(keyed, key)
    else:
        top = first_n(keyed, key, limit)
        total = top.agg(F.count(F.lit(1))).scalar()
        routed = top.withColumn("route_group", route_group(F.col("position"), total))
    routed = routed.withColumn("key", route_key(F.col("route_group"), F.col(key)))
    encoded = encode_records(routed, contract, keep_nulls=False)
    return encoded.select("position", key, "route_group", "key", "value")


def publish_keyed(rows: DataFrame, contract: Contract, sink: TopicSink, limit: int | None = None) -> Published:
    """Publish keyed rows (NULL fields left out) and count the records each group gets.  Without any, nothing is written."""
    records = keyed_records(rows, contract, limit=limit)
    if require_key(rows).select("item_id").isEmpty():
        return Published(records, {"sent": 0, "item_group": 0, "manual_item_group": 0})
    summary = publish(records, sink, metrics=[
        F.count_if(F.col("route_group") == FIRST_GROUP).alias("item_group"),
        F.count_if(F.col("route_group") == SECOND_GROUP).alias("manual_item_group")])
    return Published(records, summary)


def published_keyed(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Read back the records a keyed publish wrote to a fresh topic, with position and group."""
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(sink.path).where(F.col("topic") == sink.topic)
    key_text = F.col("key").cast("string")
    first = key_text.startswith(FIRST_GROUP + "_")
    group = F.when(first, F.lit(FIRST_GROUP)).otherwise(F.lit(SECOND_GROUP))
    item_start = F.when(first, F.lit(len(FIRST_GROUP) + 2)).otherwise(F.lit(len(SECOND_GROUP) + 2))
    base = log.agg(F.min("offset")).scalar()
    return log.select(
        (F.col("offset") - base).alias("position"),
        key_text.alias("key"), group.alias("route_group"), item_start.alias("_start"),
        F.col("value").cast("string").alias("value"),
    ).select("position", F.expr("substring(key, _start)").alias("item_id"), "route_group", "key", "value")


def _keyed_job(spark: SparkSession, rows: DataFrame, contract: Contract, limit: int | None) -> DataFrame:
    sink = TopicSink(ITEM_TOPIC, new_scratch(spark, "topic"))
    publish_keyed(rows, contract, sink, limit)
    return published_keyed(spark, sink)


def publish_items_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every keyed source item as a keyed record; returns the records written."""
    t = ItemTables(spark, base_dir)
    return _keyed_job(spark, t.source(), t.contract, None)


def publish_first_hundred_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the 100 smallest source keys as keyed records; returns the records written."""
    t = ItemTables(spark, base_dir)
    return _keyed_job(spark, t.source(), t.contract, 100)


def publish_changed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish only source items the target lacks or holds differently."""
    t = ItemTables(spark, base_dir)
    states = reconcile(t.source(), t.sink(), t.contract).where(F.col("state").isin("only_source", "differs"))
    changed = t.source().join(states.select("item_id"), "item_id", "left_semi")
    return _keyed_job(spark, changed, t.contract, None)


def publish_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempted and sent counts of a keyed publish of the source table, counted while writing."""
    t = ItemTables(spark, base_dir)
    rows = require_key(t.source())
    sink = TopicSink(ITEM_TOPIC, new_scratch(spark, "topic"))
    result = publish_keyed(rows, t.contract, sink)
    s = result.summary
    attempted = rows.agg(F.count(F.lit(1)).alias("attempted"))
    return attempted.select(
        "attempted", F.lit(int(s.get("sent", 0))).cast("long").alias("sent"),
        F.lit(int(s.get("item_group", 0))).cast("long").alias("item_group"),
        F.lit(int(s.get("manual_item_group", 0))).cast("long").alias("manual_item_group"))


def snapshot_records(rows: DataFrame, contract: Contract, limit: int | None = None) -> DataFrame:
    """Normalised rows as unkeyed records with every field written: all of them, in no set order, or the ``limit`` with the
    smallest keys."""
    keyed = require_key(rows)
    normal = normalize_source(keyed if limit is None else first_n(keyed, "item_id", limit), contract)
    records = encode_records(normal, contract, keep_nulls=True)
    if limit is None:
        records = number_rows(records.select("item_id", "value"))
    return records.select("position", "item_id", "value")


def publish_snapshot(rows: DataFrame, contract: Contract, sink: TopicSink, limit: int | None = None) -> Published:
    records = snapshot_records(rows, contract, limit)
    summary = publish(records.select("position", "value"), sink, key=None)
    return Published(records, summary)


def _snapshot_job(spark: SparkSession, base_dir: str, limit: int | None) -> DataFrame:
    t = ItemTables(spark, base_dir)
    sink = TopicSink(ITEM_TOPIC, new_scratch(spark, "topic"))
    publish_snapshot(t.source(), t.contract, sink, limit)
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(sink.path)
    value = F.col("value").cast("string")
    return log.select(F.get_json_object(value, "$.itemId").alias("item_id"), value.alias("value"))


def snapshot_items_unkeyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the source table as unkeyed, fully written records; returns item and value."""
    return _snapshot_job(spark, base_dir, None)


def snapshot_first_hundred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the 100 smallest source keys as an unkeyed snapshot; returns item and value."""
    return _snapshot_job(spark, base_dir, 100)


def split_items_halves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source items numbered in key order and labelled for the two reader groups."""
    t = ItemTables(spark, base_dir)
    return split_halves(require_key(t.source().select("item_id")), "item_id")


def normalize_source_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows as the snapshot publisher reads them."""
    t = ItemTables(spark, base_dir)
    return normalize_source(t.source(), t.contract)


def encode_items_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source row as a JSON record with all 88 fields, NULLs written."""
    t = ItemTables(spark, base_dir)
    return encode_records(t.source(), t.contract, keep_nulls=True).select("item_id", "value")


def encode_items_omit_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source row as a JSON record holding only its non-null columns."""
    t = ItemTables(spark, base_dir)
    return encode_records(t.source(), t.contract, keep_nulls=False).select("item_id", "value")


def roundtrip_failures(rows: DataFrame, contract: Contract) -> DataFrame:
    """Rows that do not come back unchanged from encode (NULLs left out) then decode."""
    encoded = encode_records(rows, contract, keep_nulls=False)
    envelope = encoded.select(F.struct(*contract.names).alias("_row"), F.col("value").cast("binary").alias("value"))
    decoded = decode_records(envelope, contract, keep=["_row"])  # each record takes its row along, so nothing is joined
    diff = differing_columns([(c, F.col("_row")[c], F.col(c)) for c in contract.names])
    differing = F.when(F.col("reject_reason").isNotNull(), F.array().cast("array<string>")).otherwise(diff)
    out = decoded.select("_row.item_id", "reject_reason", differing.alias("differing"))
    return out.where(F.col("reject_reason").isNotNull() | (F.size("differing") > 0))


def encode_decode_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows whose encoded record is refused or decodes to other values."""
    t = ItemTables(spark, base_dir)
    return roundtrip_failures(t.source(), t.contract)
