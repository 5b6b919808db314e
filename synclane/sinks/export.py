"""A table exported once in key order, from which any page is read by opening only the files that hold it.

Below the export's folder, ``rows`` holds the table, sorted by key within and across its files, and ``files`` one row per
file: its name, its first key, its number of rows and the position of its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synclane.operators.clean import require_key


def export_in_order(df: DataFrame, key: str, path: str) -> None:
    """Write every row with a key, in ascending order of the unique ``key``, to the new folder ``path``."""
    keyed = require_key(df, [key])
    keyed.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.parquet(f"{path}/rows")
    rows = df.sparkSession.read.schema(keyed.schema).parquet(f"{path}/rows")
    files = rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min(key).alias("first_key"), F.count("*").alias("n_rows"))
    # One row per file, so a single task can add them up.
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("first_position", F.coalesce(F.sum("n_rows").over(before), F.lit(0))).coalesce(1).write.parquet(f"{path}/files")


def _placed(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with their ``position``: that of their file's first row and their place in the file."""
    own = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("_place"))
    return own.join(F.broadcast(files.select("file", "first_position")), "file").select(
        *rows.columns, (F.col("first_position") + F.col("_place")).alias("position"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported rows with their 0-based ``position`` in key order."""
    return _placed(spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/files"))


def read_page(spark: SparkSession, path: str, page_no: int, size: int = 15) -> DataFrame:
    """Page ``page_no`` of an export with ``size`` rows a page, with positions; past the end it is empty.

    However deep the page, only the files that hold its rows are opened: mostly one, at times two.
    """
    if page_no < 0 or size < 0:
        raise ValueError("page and size must not be negative")
    files, rows = spark.read.parquet(f"{path}/files"), spark.read.parquet(f"{path}/rows")
    first, end = page_no * size, (page_no + 1) * size
    held = files.where((F.col("first_position") < end) & (F.col("first_position") + F.col("n_rows") > first))
    names = [r["file"] for r in held.select("file").collect()] if size else []
    if not names:
        return rows.withColumn("position", F.lit(0).cast("long")).limit(0)
    some = spark.read.schema(rows.schema).parquet(*(f"{path}/rows/{name}" for name in names))
    return _placed(some, files).where(F.col("position").between(first, end - 1))
