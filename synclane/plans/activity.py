"""How each department's range of active items developed, day by day, from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synclane.functions.time import utc_date
from synclane.operators.records import decode_records
from synclane.plans.catalog import ItemTables
from synclane.plans.sync import SYNC_AS_OF, change_candidates
from synclane.session import new_scratch


def active_by_day(changes: DataFrame, before: DataFrame) -> DataFrame:
    """Per day and department the items active at the day's end, and how many of them came and went.

    ``changes`` holds ``item_id``, ``dept_id``, ``status`` and the log position of every applied change; an item's last
    one of a UTC day holds for that day's end.  ``before`` holds the items' rows before the first change.  An item is
    active if its status is ``A``.  Days run from the first to the last change without gaps, and a department appears on
    those on which it has active items or lost some.  Pass written ``changes``: they are read twice.
    """
    last = F.max(F.struct("timestamp", "topic", "partition", "offset", "dept_id", "status")).alias("last")
    ends = changes.groupBy("item_id", utc_date(F.col("timestamp")).alias("day")).agg(last)
    day = utc_date(F.col("timestamp"))
    first, end = changes.agg(F.min(day)).scalar(), changes.agg(F.max(day)).scalar()
    # The day before the first one stands for the state that the log found.
    eve = before.where("item_id IS NOT NULL").select("item_id", F.date_sub(first, 1).alias("day"), "dept_id", "status")
    states = ends.select("item_id", "day", "last.dept_id", "last.status").unionByName(eve).select(
        "item_id", "day", F.when(F.col("status") == "A", F.struct("dept_id")).alias("at"))
    moved = states.withColumn("was", F.lag("at").over(Window.partitionBy("item_id").orderBy("day"))).where(~F.col("at").eqNullSafe(F.col("was")))
    steps = moved.select("day", F.explode(F.array(
        F.struct(F.col("at").alias("place"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("was").alias("place"), F.lit(0).alias("came"), F.lit(1).alias("went")))).alias("step")).where("step.place IS NOT NULL")
    daily = steps.groupBy("day", F.col("step.place.dept_id").alias("dept_id")).agg(
        F.sum("step.came").alias("added"), F.sum("step.went").alias("removed"))
    # A department's numbers hold until the day before they change again; there are few rows of each from here on.
    by_day = Window.partitionBy("dept_id").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    held = daily.select("*", F.sum(F.col("added") - F.col("removed")).over(running).alias("active_items"),
                        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), end).alias("until"))
    every = held.select(F.explode(F.sequence("day", "until")).alias("on_day"), "*")
    on_change = lambda c: F.when(F.col("on_day") == F.col("day"), F.col(c)).otherwise(0).alias(c)
    return every.select(F.col("on_day"), "dept_id", "active_items", on_change("added"), on_change("removed")).where(
        (F.col("on_day") >= first) & ((F.col("active_items") > 0) | (F.col("removed") > 0))).withColumnRenamed("on_day", "day")


def active_items_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active items of each department at every day's end, with those that came and went."""
    t = ItemTables(spark, base_dir)
    path = f"{new_scratch(spark, 'changes')}/rows"
    keyed = decode_records(t.messages(), t.contract).where(F.col("item_id").isNotNull())
    change_candidates(keyed, t.contract, SYNC_AS_OF).select(
        "item_id", "dept_id", "status", "timestamp", "topic", "partition", "offset").write.parquet(path)
    return active_by_day(spark.read.parquet(path), t.sink())
