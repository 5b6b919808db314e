"""Repairs of rejected changes and the log keyed by item, against plain loops over small made-up logs."""

import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from synclane.contract import ENVELOPE_COLUMNS, ITEM_CONTRACT
from synclane.plans.rekey import places_by_item, rekeyed_log
from synclane.plans.repair import items_behind, named_records, repairs, send_repairs
from synclane.sinks.topic import TopicSink

LOG = "key binary, value binary, topic string, partition int, offset long, s long"


def _log(spark, records):
    rows = [(None, None if value is None else bytearray(value, "utf-8"), *at, s) for value, at, s in records]
    return spark.createDataFrame(rows, LOG).withColumn("timestamp", F.timestamp_seconds("s")).select(*ENVELOPE_COLUMNS)


def test_source_records_are_not_broadcast(spark):
    behind = spark.createDataFrame([("a", 1)], "item_id string, rejected long")
    source = spark.createDataFrame([("a",)], "item_id string")
    source = source.select("item_id", *(F.lit(None).cast(f.spark_type).alias(f.name) for f in ITEM_CONTRACT.fields[1:]))
    found = repairs(behind, source, ITEM_CONTRACT)
    assert [r["value"] for r in found.collect()] == ['{"itemId":"a"}']
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_rejected_changes_are_repaired_from_the_source(spark, tmp_path):
    bad = lambda item: json.dumps({"itemId": item, "itemLevel": "x"})
    records = [
        ('{"itemId":"old"}', ("t", 0, 0), 100), (bad("old"), ("t", 0, 1), 50), (bad("old"), ("t", 1, 0), 100),  # neither is later
        ('{"itemId":"late"}', ("t", 0, 2), 100), (bad("late"), ("t", 0, 3), 101), (bad("late"), ("t", 1, 1), 300), (bad("late"), ("t", 1, 2), 9),
        (bad("never"), ("t", 0, 4), 7), (bad("gone"), ("t", 0, 5), 7), (bad("long"), ("t", 0, 6), 7),
        ('{"itemId":"first","itemLevel":"x","itemId":"twice"}', ("t", 0, 7), 7),
        # None of these names an item by the strict standard.
        ("{'itemId':'single','itemLevel':'x'}", ("t", 1, 3), 7), (bad("after") + " end", ("t", 1, 4), 7), (bad("cut")[:-1], ("t", 1, 5), 7),
        ('{"itemId":7,"itemLevel":"x"}', ("t", 1, 6), 7), (f"[{bad('array')}]", ("t", 1, 7), 7), ("null", ("t", 1, 8), 7), (None, ("t", 1, 9), 7)]
    log = _log(spark, records + records[4:8])
    named_records(log, ITEM_CONTRACT).write.parquet(f"{tmp_path}/named")
    behind = items_behind(spark.read.parquet(f"{tmp_path}/named"))
    found = {r["item_id"]: (r["rejected"], r["s"]) for r in behind.withColumn("s", F.unix_seconds("last_rejected")).collect()}
    assert found == {"late": (2, 300), "never": (1, 7), "gone": (1, 7), "long": (1, 7), "twice": (1, 7)}

    items = [("late", "ok"), ("never", None), ("long", "x" * 256), ("twice", "é\""), ("old", "ok")]
    source = spark.createDataFrame(items, "item_id string, item_long_desc string")
    source = source.select(*(c if c in source.columns else F.lit(None).cast(f.spark_type).alias(c)
                             for f in ITEM_CONTRACT.fields for c in [f.name]))
    repaired = repairs(behind, source, ITEM_CONTRACT)
    outcomes = {r["item_id"]: (r["outcome"], r["value"] and json.loads(r["value"])) for r in repaired.collect()}
    assert outcomes == {
        "late": ("sent", {"itemId": "late", "itemLongDesc": "ok"}), "never": ("sent", {"itemId": "never"}), "gone": ("no_source", None),
        "long": ("refused", None), "twice": ("sent", {"itemId": "twice", "itemLongDesc": "é\""})}
    sink = TopicSink("t", f"{tmp_path}/topic")
    assert send_repairs(repaired, sink) == 3
    sent = spark.read.parquet(sink.path).selectExpr("string(key)").collect()
    assert {r[0] for r in sent} == {"item_group_late", "manual-item-group_never", "manual-item-group_twice"}
    assert send_repairs(repaired.where("outcome = 'refused'"), sink) == 0


def test_items_keep_their_order_in_one_partition(spark, tmp_path):
    chance = random.Random(8)
    names = [f"i{k}" for k in range(300)]
    records = []
    for partition in range(3):
        for offset in range(0, 1_500, 2):
            item = "busy" if chance.random() < 0.3 else chance.choice(names[:5] if chance.random() < 0.2 else names)
            records.append((json.dumps({"itemId": item}), ("t", partition, offset), offset // 7 + chance.randrange(-200, 50) + 1_000))
    log = _log(spark, records + records[:40])
    named_records(log, ITEM_CONTRACT).drop("refused").dropDuplicates(["topic", "partition", "offset"]).write.parquet(f"{tmp_path}/records")
    places = places_by_item(spark.read.parquet(f"{tmp_path}/records"), partitions=4).cache()
    where = {(r["topic"], r["partition"], r["offset"]): (r["new_partition"], r["new_offset"]) for r in places.collect()}
    assert len(where) == places.count() == len(records)

    by_item, by_partition = defaultdict(list), defaultdict(list)
    for value, at, s in records:
        by_item[json.loads(value)["itemId"]].append((where[at], at, s))
        by_partition[where[at][0]].append((where[at][1], value))
    for rows in by_item.values():
        rows.sort()
        assert len({place[0] for place, _, _ in rows}) == 1
        for partition in range(3):
            offsets = [at[2] for _, at, _ in rows if at[1] == partition]
            assert offsets == sorted(offsets)
        tops = {at[1]: (s, at) for _, at, s in sorted(rows, key=lambda r: r[1])}
        assert rows[-1][1] == max(tops.values())[1]
    light = []
    for rows in by_partition.values():
        assert sorted(offset for offset, _ in rows) == list(range(len(rows)))
        light.append(len(rows) - max(Counter(value for _, value in rows).values()))
    assert len(light) == 4 and max(light) <= 2 * sum(light) / 4

    moved = rekeyed_log(log, places, "new").selectExpr("string(key)", "string(value)", "partition", "offset", "unix_seconds(timestamp)").collect()
    assert {tuple(r) for r in moved} == {(json.loads(v)["itemId"], v, *where[at], s) for v, at, s in records} and len(moved) == len(records)
    assert places_by_item(spark.read.parquet(f"{tmp_path}/records").limit(0)).count() == 0
