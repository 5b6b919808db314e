"""Frequent items in one bounded-memory pass (the Misra-Gries summary).

Each task keeps at most ``k`` counters while it streams its rows in Arrow batches; the per-task
summaries are then added up.  A summary undercounts an item by at most its task's row count
divided by ``k + 1``, so the added-up estimate is low by at most ``N / (k + 1)`` for ``N`` rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.session import scratch_root

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "item string, estimate long, rows long"


def _trim(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for batch in batches:
            col = batch["item"]
            rows += len(col)
            for item, c in col.value_counts(dropna=True).items():
                counts[item] = counts.get(item, 0) + int(c)
            counts = _trim(counts, k)
        items = list(counts.items())
        # The task's row count rides on every row; an empty task reports its count on a NULL item.
        if not items:
            items = [(None, 0)]
        yield pd.DataFrame({"item": [i for i, _ in items], "estimate": [c for _, c in items],
                            "rows": [rows] * len(items)})
    return summarise


def frequent_items(df: DataFrame, item: str, min_share: float, error: float = 0.001) -> DataFrame:
    """Items holding more than ``min_share`` of the rows (NULL items excluded from both).

    Returns ``item`` and ``records_estimate``; no item with fewer than ``min_share - error`` of the
    rows is returned and every estimate is within ``error`` times the row count.
    """
    k = int(1 / error)
    source = df.where(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"))
    # The summaries are at most k rows per task; they are checkpointed so the pass runs once.
    scratch_root(df.sparkSession)
    parts = (source.mapInPandas(_summaries(k), _SUMMARY_SCHEMA)
             .withColumn("_task", F.spark_partition_id()).checkpoint(eager=True))
    per_task = parts.groupBy("_task").agg(F.max("rows").alias("rows"))
    total = per_task.agg(F.sum("rows")).scalar()
    merged = parts.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("estimate").alias("est"))
    keep = merged.where(F.col("est") >= (F.lit(min_share) - F.lit(error)) * total)
    return keep.select(F.col("item").alias(item), F.col("est").cast("double").alias("records_estimate"))
