"""Tailing the item topic: every decodable record, optionally from a group's position or until a
count is reached."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from synclane.contract import Contract
from synclane.operators.records import accepted_only, decode_records
from synclane.sinks.topic import path_exists
from synclane.sources.topic import LogSource, read_topic_stream


def _decodable(log: DataFrame, contract: Contract) -> DataFrame:
    return accepted_only(decode_records(log, contract)).select(
        "topic", "partition", "offset", "timestamp", "key_text", *contract.names)


def tail_topic(spark: SparkSession, source: LogSource, contract: Contract, out_path: str, checkpoint: str,
               start: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every decodable record (no defaults) to ``out_path`` and return what was written.

    ``start`` optionally holds (topic, partition, next_offset): records below a partition's next
    offset were read before and are skipped.  The query runs until the log present at start is
    read; rerun with the same checkpoint, it continues with newer records only.
    """
    stream = read_topic_stream(spark, source, max_files_per_trigger)
    if start is not None:
        stream = stream.join(F.broadcast(start), ["topic", "partition"], "left").where(
            F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")
    records = _decodable(stream, contract)
    query = (records.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return _written(spark, out_path, records.schema)


def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records below ``path``; none when the log held none to write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def take_stream(spark: SparkSession, source: LogSource, contract: Contract, limit: int, out_path: str,
                checkpoint: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Tail until ``limit`` decodable records have been written, then stop the query.

    Within a micro-batch the records taken are the first by (offset, topic, partition); zero or a
    negative limit means no limit.  What earlier micro-batches wrote counts too, so a tail that was stopped before its
    limit goes on from there when it is started again with the same folders.
    """
    if limit <= 0:
        return tail_topic(spark, source, contract, out_path, checkpoint, max_files_per_trigger=max_files_per_trigger)
    reached = threading.Event()

    def taken_before(batch_id: int) -> int:
        """Records of earlier micro-batches; a replayed one is written anew."""
        if not path_exists(spark, out_path):
            return 0
        return spark.read.schema("offset long, batch long").parquet(out_path).where(F.col("batch") < batch_id).count()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        room = limit - taken_before(batch_id)
        if room <= 0:
            reached.set()
            return
        taken = _decodable(batch, contract).orderBy("offset", "topic", "partition").limit(room)
        taken.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id:012d}")
        if taken_before(batch_id + 1) >= limit:
            reached.set()

    stream = read_topic_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    while query.isActive and not reached.is_set():
        query.awaitTermination(0.5)
    if query.isActive:
        query.stop()
    return _written(spark, out_path, _decodable(stream, contract).schema).drop("batch")
