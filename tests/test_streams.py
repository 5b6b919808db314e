"""Reader groups: refused names, resumed positions and idempotent history."""

import pytest
from pyspark.sql import functions as F

from synclane.contract import ENVELOPE_SCHEMA, ITEM_CONTRACT
from synclane.sources.topic import LogSource
from synclane.streaming.tail import tail_topic, take_stream


def test_a_stopped_tail_goes_on_to_its_limit(spark, tmp_path):
    def arrive(*offsets):
        df = spark.createDataFrame([(None, bytearray(b'{"itemId":"A","packQty":1.5}' if o % 10 else b"?"), "t", 0, o) for o in offsets],
                                   "key binary, value binary, topic string, partition int, offset long")
        df.coalesce(1).withColumn("timestamp", F.timestamp_seconds("offset")).write.mode("append").parquet(f"{tmp_path}/log")

    def tail():
        taken = take_stream(spark, LogSource(f"{tmp_path}/log"), ITEM_CONTRACT, 50, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return sorted(r["offset"] for r in taken.select("offset").collect())

    readable = [o for o in range(1, 200) if o % 10]
    arrive(*range(1, 34))
    assert tail() == readable[:30]
    arrive(*range(34, 100))
    assert tail() == readable[:50]
    arrive(*range(100, 120))
    assert tail() == readable[:50]


def test_a_tail_of_an_empty_log_is_empty(spark, tmp_path):
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/log")
    found = tail_topic(spark, LogSource(f"{tmp_path}/log"), ITEM_CONTRACT, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert found.count() == 0
