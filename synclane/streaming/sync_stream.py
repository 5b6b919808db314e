"""The topic-to-table sync as a stream: every micro-batch is merged into the target.

The target keeps what each row came from, so it ends the same whatever the order of the log's files and the size of
the micro-batches, and a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import Contract
from synclane.plans.sync import mergeable_changes
from synclane.sinks.tables import KeyedTable
from synclane.sources.topic import LogSource, read_topic_stream


def sync_stream(spark: SparkSession, source: LogSource, target: KeyedTable, contract: Contract,
                checkpoint: str, as_of: dt.datetime | str | None = None,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                processing_time: str | None = None, copy_to: Callable[[DataFrame], None] | None = None):
    """Start (and with ``available_now`` wait for) the streaming sync; returns the query.

    ``copy_to`` is called once for every micro-batch with the rows that now hold for its keys, to merge them into a
    database (see :func:`synclane.sinks.jdbc.merge_into_jdbc`).  After a failure it may get the same rows again.
    """
    stream = read_topic_stream(spark, source, max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current = target.merge(mergeable_changes(batch, contract, as_of))
        if copy_to:
            copy_to(current)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def sync_in_cuts(log: DataFrame, target: KeyedTable, contract: Contract, bounds: list,
                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """Apply the log in successive time cuts, each merged onto what the one before left.

    ``bounds`` are increasing record times; cut ``i`` holds records with
    ``bounds[i] <= timestamp < bounds[i + 1]`` (the last cut includes its upper bound).
    """
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        upper = (F.col("timestamp") <= hi) if i == len(bounds) - 2 else (F.col("timestamp") < hi)
        target.merge(mergeable_changes(log.where((F.col("timestamp") >= lo) & upper), contract, as_of))
    return target.read()
