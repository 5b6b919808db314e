"""Streaming monitors: counts per clock hour that update as records arrive, late ones included.

Late records must still count in their own hour, so no watermark can close an hour.  Instead each
micro-batch is pre-aggregated to one row per (group columns, hour, item) and written as its own
folder named by the batch id (a replay rewrites the same folder); the current counts are the sum
over those partial rows, grouped by hour, with distinct items counted over the item column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.sinks.topic import path_exists


def run_monitor(stream: DataFrame, to_partials: Callable[[DataFrame], DataFrame], store: str,
                checkpoint: str) -> None:
    """Run the stream until the present input is read, appending each batch's partial counts."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        to_partials(batch).write.mode("overwrite").parquet(f"{store}/batch={batch_id:012d}")

    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_counts(spark: SparkSession, store: str, keys: list[str], sums: list[str], item: str,
                   items_out: str, schema: str) -> DataFrame:
    """The monitor's counts so far: partial sums added up, distinct items counted per key."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    parts = spark.read.parquet(store)
    per_item = parts.groupBy(*keys, item).agg(*[F.sum(c).alias(c) for c in sums])
    return per_item.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.count(item).alias(items_out))
