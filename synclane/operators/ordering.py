"""Key order: positions, halves, the first rows, pages and their navigation flags.

Positions over a whole table are computed without a single-task window: the table is range
partitioned and sorted by key, each task numbers its own rows, and the start of each task's run
comes from the (small, one row per task) table of task sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclane.session import scratch_root, shuffle_partitions

FIRST_GROUP = "item_group"
SECOND_GROUP = "manual-item-group"


def index_in_order(df: DataFrame, key: str, position: str = "position", total: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``position`` in ascending ``key`` order (the key must be unique and set).

    ``total`` optionally adds the row count to every row.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    # The keys are written with their places once: a second range shuffle would draw other boundaries.
    scratch_root(df.sparkSession)
    tagged = df.select(key).repartitionByRange(n, F.col(key)).sortWithinPartitions(key).select(
        key, F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_mid")).checkpoint()
    places = _placed(tagged, position, total).select(key, position, *([total] if total else []))
    return df.join(places, key).select(*df.columns, *places.columns[1:])


def number_rows(df: DataFrame, position: str = "position") -> DataFrame:
    """Add a unique 0-based ``position`` without gaps, in no set order.

    The rows are written where they are, and each task's rows get the numbers after those of the tasks before it, so
    nothing is sorted or shuffled.
    """
    scratch_root(df.sparkSession)
    tagged = df.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_mid")).checkpoint()
    return _placed(tagged, position).select(*df.columns, position)


def _placed(tagged: DataFrame, position: str, total: str | None = None) -> DataFrame:
    """Number written rows by the task (``_task``) that wrote them and their place in it (``_mid``)."""
    sizes = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    # One row per task: a window over it is cheap and its size is bounded by the task count.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_task",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    local = F.col("_mid") - F.shiftleft(F.col("_task").cast("long"), 33)
    return tagged.join(F.broadcast(starts), "_task").select(
        "*", (F.col("_start") + local).alias(position), *([F.col("_total").alias(total)] if total else []))


def route_group(position: Column, total: Column) -> Column:
    """The first ``floor(n / 2)`` positions go to the first group, the rest to the second."""
    return F.when(position < F.floor(total / 2), F.lit(FIRST_GROUP)).otherwise(F.lit(SECOND_GROUP))


def split_halves(df: DataFrame, key: str, position: str = "position",
                 label: str = "route_group") -> DataFrame:
    """Number rows in key order and label the first and second half; an odd count gives the
    extra row to the second half, so one row goes to the second group alone."""
    indexed = index_in_order(df, key, position=position, total="_count")
    return indexed.withColumn(label, route_group(F.col(position), F.col("_count"))).drop("_count")


def route_key(group: Column, key: Column) -> Column:
    """The log record key: group, underscore, item key."""
    return F.concat(group, F.lit("_"), key)


def first_n(df: DataFrame, key: str, n: int | None = 100, position: str = "position") -> DataFrame:
    """The ``n`` rows with the smallest keys, numbered; ``n=None`` takes every row."""
    if n is None:
        return index_in_order(df, key, position=position)
    if n < 0:
        raise ValueError("n must not be negative")
    top = df.orderBy(F.col(key)).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(F.col(key))) - 1)


def _check_page(page: int, size: int) -> None:
    if page < 0 or size < 0:
        raise ValueError("page and size must not be negative")


def page(df: DataFrame, key: str, page_no: int = 0, size: int = 15, position: str = "position") -> DataFrame:
    """Rows ``page_no * size`` to ``page_no * size + size - 1`` in key order; past the end it is empty."""
    _check_page(page_no, size)
    start = page_no * size
    top = df.orderBy(F.col(key)).offset(start).limit(size)
    return top.withColumn(position, F.row_number().over(Window.orderBy(F.col(key))) - 1 + start)


def last_page(df: DataFrame, key: str, size: int = 15, position: str = "position") -> DataFrame:
    """The last page in key order, found from the end so only ``size`` rows are ever held."""
    _check_page(0, size)
    if size == 0:
        return page(df, key, 0, 0, position)
    total = df.agg(F.count(F.col(key))).scalar()
    tail = df.orderBy(F.col(key).desc()).limit(size)
    from_end = F.row_number().over(Window.orderBy(F.col(key).desc())) - 1
    numbered = tail.withColumn(position, total - 1 - from_end)
    last_start = (F.ceil(total / size) - 1) * size
    return numbered.where(F.col(position) >= last_start)


def page_info(df: DataFrame, key: str, page_no: int = 0, size: int = 15) -> DataFrame:
    """One row of totals and navigation flags for a page."""
    _check_page(page_no, size)
    counted = df.agg(F.count(F.col(key)).alias("total_elements"))
    total_pages = (F.when(F.lit(size) == 0, F.lit(1))
                   .otherwise(F.ceil(F.col("total_elements") / F.lit(max(size, 1))))).cast("int")
    with_pages = counted.select("total_elements", total_pages.alias("total_pages"))
    last = F.lit(page_no) >= F.col("total_pages") - 1
    return with_pages.select(
        "total_elements", "total_pages", F.lit(page_no).cast("int").alias("page"),
        F.lit(size).cast("int").alias("size"), (F.lit(page_no) == 0).alias("first"),
        last.alias("last"), (~last).alias("has_next"), (F.lit(page_no) > 0).alias("has_previous"))


def page_index(df: DataFrame, key: str, size: int = 15) -> DataFrame:
    """Every row's position, page and slot, so any page is a filter on ``page``."""
    if size <= 0:
        raise ValueError("size must be positive")
    indexed = index_in_order(df.select(key), key)
    return indexed.select(
        key, "position", F.floor(F.col("position") / size).cast("int").alias("page"),
        (F.col("position") % size).cast("int").alias("slot"))
