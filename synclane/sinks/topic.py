"""Publishing records to a topic: Kafka, or a folder of Parquet envelope files.

A Parquet-backed topic has no broker to assign positions, so the writer stamps them: the
partition is a hash of the record key (unkeyed records are spread by their position) and the
offset continues after the topic's highest offset.  Offsets of one publish are its positions
plus that base, so they increase with position and may leave gaps within a partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from synclane.contract import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TopicSink:
    """Where published records go: ``path`` for a Parquet-backed topic, or a Kafka cluster."""

    topic: str
    path: str = ""
    partitions: int = 3
    kafka_servers: str | None = None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _next_offset(spark: SparkSession, sink: TopicSink) -> Column:
    if not path_exists(spark, sink.path):
        return F.lit(0).cast("long")
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(sink.path).where(F.col("topic") == sink.topic)
    return log.agg(F.coalesce(F.max("offset") + 1, F.lit(0).cast("long"))).scalar()


def publish(records: DataFrame, sink: TopicSink, position: str = "position", key: str | None = "key",
            value: str = "value", metrics: Sequence[Column] = ()) -> dict:
    """Append one record per row and return the counts measured during the write.

    ``records`` holds a unique ``position`` (the publish order), the JSON ``value`` and, for a
    keyed publish, the record ``key``.  The result always holds ``sent``; ``metrics`` adds named
    aggregate columns computed in the same pass.  A failed write raises.
    """
    observation = Observation("publish")
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    if sink.kafka_servers:
        out = records.select(key_col.cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))
        out = out.observe(observation, F.count(F.lit(1)).alias("sent"), *metrics)
        (out.write.format("kafka").option("kafka.bootstrap.servers", sink.kafka_servers)
         .option("topic", sink.topic).save())
        return dict(observation.get)
    base = _next_offset(records.sparkSession, sink)
    if key:
        part = F.pmod(F.xxhash64(key_col), F.lit(sink.partitions))
    else:
        part = F.pmod(F.col(position), F.lit(sink.partitions))
    envelope = records.select(
        key_col.cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(sink.topic).alias("topic"),
        part.cast("int").alias("partition"),
        (F.col(position) + base).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        *[F.col(c) for c in records.columns if c not in (key, value, position)],
    )
    observed = envelope.observe(observation, F.count(F.lit(1)).alias("sent"), *metrics)
    observed.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(sink.path)
    return dict(observation.get)
