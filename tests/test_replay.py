"""Missed records and active items, against plain loops over small made-up logs."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from synclane.contract import ITEM_CONTRACT
from synclane.operators.records import decode_records
from synclane.plans.activity import active_by_day
from synclane.plans.catalog import CONSUMED_SCHEMA
from synclane.plans.replay import replay_missed


def test_missed_records_are_read_again(spark, tmp_path):
    chance = random.Random(5)
    offsets = [(p, o) for p in (0, 1) for o in range(0, 120, 2)]
    rejected = {at for at in offsets if chance.random() < 0.2}
    rows = [(None, bytearray(b"[" if at in rejected else b'{"itemId":"A"}'), "t", *at, 1000 - at[1]) for at in offsets]
    log = spark.createDataFrame(rows + rows[:9], "key binary, value binary, topic string, partition int, offset long, s long")
    log = log.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
    read = {(g, *at) for g in ("a", "B") for at in offsets if at[1] < 90 and chance.random() < 0.7} | {("none", 7, 7)}
    history = [("A", g, "t", p, o, None, None, None) for g, p, o in sorted(read)] + [("A", "a", "t", None, 3, None, None, None)]
    consumed = spark.createDataFrame(history + history[:5], CONSUMED_SCHEMA)
    consumed.write.parquet(f"{tmp_path}/history")

    expected = set()
    for group in ("a", "B"):
        for partition in (0, 1):
            end = max(o for g, p, o in read if (g, p) == (group, partition))
            accepted = [at for at in offsets if at[0] == partition and at[1] <= end and at not in rejected]
            for missed, run in groupby(accepted, key=lambda at: (group, *at) not in read):
                if missed:
                    run = [o for _, o in run]
                    expected.add((group, partition, run[0], run[-1], len(run), 1000 - run[-1]))

    def replay(history, states):
        found = replay_missed(history, decode_records(log, ITEM_CONTRACT), log, f"{tmp_path}/history", f"{tmp_path}/{states}",
                              "2026-11-01 00:00:00")
        return [(r["consumer_group"], r["partition"], r["from_offset"], r["to_offset"], r["records"], r["s"])
                for r in found.withColumn("s", F.unix_seconds("oldest")).collect()]

    found = replay(consumed, "one")
    assert len(found) == len(expected) and set(found) == expected
    added = spark.read.parquet(f"{tmp_path}/history").count() - consumed.count()
    assert added == sum(r[4] for r in expected)
    assert replay(spark.read.parquet(f"{tmp_path}/history"), "two") == []


def test_replay_decodes_the_log_once(spark, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def reason(offset):
        decoded.add(1)

    log = spark.range(6).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp",
                                    "'A' AS item_id", "'' AS short_dsc", "'A' AS status")
    consumed = spark.createDataFrame([("A", "a", "t", 0, o, None, None, None) for o in (0, 5)], CONSUMED_SCHEMA)
    found = replay_missed(consumed, log.withColumn("reject_reason", reason("offset")), log, f"{tmp_path}/history",
                          f"{tmp_path}/states", "2026-11-01 00:00:00")
    assert [(r["from_offset"], r["to_offset"]) for r in found.collect()] == [(1, 4)]
    assert decoded.value == 6


def test_active_items_by_day(spark):
    chance = random.Random(3)
    status, dept = ["A", "A", "a", "D", None, "A "], [1, 2, None]
    changes = [(chance.choice("uvwxyz"), chance.choice(dept), chance.choice(status), chance.choice([0, 1, 2, 5, 6, 9]) * 86_400 + chance.randrange(3),
                "t", chance.randrange(2), offset) for offset in range(60)]
    changes += [("u", 1, "D", 12 * 86_400, "t", 0, 100)]
    before = [(item, chance.choice(dept), chance.choice(status)) for item in "uvwabc"]
    df = spark.createDataFrame(changes, "item_id string, dept_id int, status string, s long, topic string, partition int, offset long")
    df = df.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
    target = spark.createDataFrame(before, "item_id string, dept_id int, status string")

    rows = {item: (d, s) for item, d, s in before}
    active = lambda: {(d, item) for item, (d, s) in rows.items() if s == "A"}
    expected, was = set(), active()
    for day in range(13):
        for item, d, s, *_ in sorted((c for c in changes if c[3] // 86_400 == day), key=lambda c: c[3:]):
            rows[item] = (d, s)
        now = active()
        for d in dept:
            here, there = ({i for e, i in of if e == d} for of in (now, was))
            if here or there - here:
                expected.add((day, d, len(here), len(here - there), len(there - here)))
        was = now
    found = active_by_day(df, target).withColumn("day", F.unix_date("day")).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected
    assert active_by_day(df.limit(0), target).count() == 0
