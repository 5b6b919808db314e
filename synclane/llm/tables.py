"""Reading the corpus tables and writing intermediate ones to the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from synclane.session import new_scratch, tune_for_long_texts


_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    tune_for_long_texts(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` as a table in the shared scratch folder: later steps read it instead of repeating the
    work, also after an executor is lost.

    Reading Parquet holds thousands of a file's rows at once, so a table whose rows take megabytes needs files
    of few rows: ``rows_per_file`` at most, if it is set.
    """
    tune_for_long_texts(df.sparkSession)
    path = f"{new_scratch(df.sparkSession, name)}/table"
    if (made := _MADE.get()) is not None:
        made.append(path)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noted(made: list[str]) -> Iterator[None]:
    """Add the paths of all tables ``written`` inside the block to ``made``."""
    token = _MADE.set(made)
    try:
        yield
    finally:
        _MADE.reset(token)


def remove(spark: SparkSession, made: list[str]) -> None:
    """Delete tables noted while they were written, which nothing reads any more, and empty the list."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(conf).delete(path, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
