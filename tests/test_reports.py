"""Reports over a small hand-made log with stated results."""

import datetime as dt

from synclane.plans.consumption import consumer_lag

LOG = "topic string, partition int, offset bigint, timestamp timestamp"
READ = "consumer_group string, kafka_topic string, kafka_partition int, kafka_offset bigint"


def test_consumer_lag(spark):
    at = lambda minute: dt.datetime(2026, 10, 1, 12, minute)
    # Offset 3 is delivered twice, 4 is missing; partition 1 was never read by anyone.
    log = spark.createDataFrame([("t", 0, o, at(m)) for o, m in ((1, 9), (2, 8), (3, 5), (3, 5), (5, 7))] + [("t", 1, 0, at(1))], LOG)
    # "b" has read everything, "c" only names an offset the log does not hold, "d" gives no position.
    read = spark.createDataFrame([("a", "t", 0, 1), ("a", "t", 0, 2), ("b", "t", 0, 5), ("c", "t", 0, 99), ("d", "t", None, None)], READ)
    lag = {(r["consumer_group"], r["partition"]): (r["next_offset"], r["log_end"], r["lag"], r["oldest_unread"])
           for r in consumer_lag(read, log).collect()}
    assert lag == {
        ("a", 0): (3, 6, 2, at(5)), ("b", 0): (6, 6, 0, None), ("c", 0): (None, 6, 4, at(5)), ("d", 0): (None, 6, 4, at(5)),
        **{(g, 1): (None, 1, 1, at(1)) for g in "abcd"}}


def test_latest_change_of_each_item(spark, tmp_path):
    """A log partition gives its highest offset; among partitions the latest record time wins."""
    from synclane.contract import ITEM_CONTRACT, ENVELOPE_SCHEMA
    from synclane.plans.sync import latest_change_per_item

    at = lambda day: dt.datetime(2026, 10, day)
    value = lambda item: bytearray(f'{{"itemId":"{item}"}}'.encode())
    rows = [(None, value("A"), "t", 0, 1, at(9)), (None, value("A"), "t", 0, 2, at(3)), (None, value("A"), "t", 0, 2, at(3)),
            (None, value("A"), "t", 1, 1, at(4)), (None, value("B"), "t", 0, 3, at(1)), (None, value("B"), "t", 1, 2, at(1)),
            (None, bytearray(b"{}"), "t", 1, 3, at(5)), (None, bytearray(b"42"), "t", 1, 4, at(5))]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/item_messages.parquet")
    rules = [(f.name, i, f.wire_name, f.spark_type, f.max_length, f.exact_length, None, None)
             for i, f in enumerate(ITEM_CONTRACT.fields, 1)]
    spark.createDataFrame(rules, "column_name string, ordinal int, wire_name string, spark_type string, max_length int, "
                          "exact_length boolean, default_value string, default_kind string").write.parquet(f"{tmp_path}/field_rules.parquet")
    found = {tuple(r) for r in latest_change_per_item(spark, str(tmp_path)).collect()}
    assert found == {("A", "t", 1, 1, at(4), 3), ("B", "t", 1, 2, at(1), 2)}
