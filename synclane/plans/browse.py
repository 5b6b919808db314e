"""Counting, paging, ordered export and parallel import of the item table, and the re-runnable seed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.operators.clean import require_key
from synclane.operators.merge import replace_where
from synclane.operators.ordering import first_n, last_page, page, page_index, page_info
from synclane.plans.catalog import ItemTables
from synclane.session import new_scratch
from synclane.sinks.export import export_in_order, read_export
from synclane.sources.ranges import key_ranges, scan_ranges

PAGE_SIZE = 15
FIRST_BATCH = 100
READERS = 16
SEED_PREFIX_PREDICATE = "item_id LIKE 'DEMO-%'"

COUNT_ITEMS_SQL = "SELECT count(*) AS total FROM item_source"
COUNT_KEYED_ITEMS_SQL = "SELECT count(item_id) AS total FROM item_source"
PAGE_INFO_DEFAULT_SQL = """
WITH c AS (SELECT count(item_id) AS total_elements FROM item_source)
SELECT total_elements, CAST(ceil(total_elements / 15.0) AS INTEGER) AS total_pages, 0 AS page, 15 AS size,
       true AS first, 0 >= CAST(ceil(total_elements / 15.0) AS INTEGER) - 1 AS last,
       NOT (0 >= CAST(ceil(total_elements / 15.0) AS INTEGER) - 1) AS has_next, false AS has_previous
FROM c
"""
PAGE_INDEX_ITEMS_SQL = """
SELECT item_id, position, CAST(position // 15 AS INTEGER) AS page, CAST(position % 15 AS INTEGER) AS slot
FROM (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS position
      FROM item_source WHERE item_id IS NOT NULL)
"""


def count_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the item table, whatever its values."""
    return ItemTables(spark, base_dir).source().agg(F.count(F.lit(1)).alias("total"))


def count_keyed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a key (empty strings count): the paging total."""
    return ItemTables(spark, base_dir).source().agg(F.count("item_id").alias("total"))


def page_items_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 0 of the item table in key order, with each row's position."""
    return page(require_key(ItemTables(spark, base_dir).source()), "item_id", 0, PAGE_SIZE)


def page_items_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last page of the item table in key order, with each row's position."""
    return last_page(require_key(ItemTables(spark, base_dir).source()), "item_id", PAGE_SIZE)


def page_info_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and navigation flags of page 0 with 15 rows per page."""
    return page_info(ItemTables(spark, base_dir).source(), "item_id", 0, PAGE_SIZE)


def page_index_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed item's position, page and slot for 15-row pages."""
    return page_index(require_key(ItemTables(spark, base_dir).source()), "item_id", PAGE_SIZE)


def first_hundred_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 keyed items with the smallest keys, numbered: the default publish batch."""
    return first_n(require_key(ItemTables(spark, base_dir).source()), "item_id", FIRST_BATCH)


def export_items_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole item table exported in key order: the exported rows with their positions."""
    t = ItemTables(spark, base_dir)
    path = new_scratch(spark, "export")
    export_in_order(t.source(), "item_id", path)
    return read_export(spark, path)


def import_items_by_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item table loaded through sixteen readers, each with its own query for a range of keys: what each one loaded.

    The folder's table stands for the database's and answers the readers' conditions as that would;
    :func:`synclane.sources.ranges.scan_jdbc_by_range` sends them to a database.
    """
    table = ItemTables(spark, base_dir).source()
    ranges = key_ranges(table, "item_id", READERS)
    path = f"{new_scratch(spark, 'imported')}/rows"
    scan_ranges(table.where, ranges, "item_id").write.partitionBy("range_no").parquet(path)
    loaded = spark.read.parquet(path).groupBy("range_no").agg(F.count("*").alias("items"))
    planned = spark.createDataFrame([(r.number, r.from_key, r.to_key, r.condition("item_id")) for r in ranges],
                                    "range_no int, from_key string, to_key string, condition string")
    return planned.join(loaded, "range_no").select("range_no", "from_key", "to_key", "items", "condition")


def reload_seed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item table after the seed load is re-run: seed-prefixed keys removed, the batch added."""
    t = ItemTables(spark, base_dir)
    return replace_where(t.source(), t.seed_batch(), SEED_PREFIX_PREDICATE, t.contract.key)
