"""An archive of the log, split by topic and UTC day, that holds every record once.

Each micro-batch adds what the archive lacks, in partitions of its own below the topic's and day's.  A replayed batch
overwrites those, and a log read again from the start adds nothing, so no order of files, size of batches or lost
checkpoint leaves a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import POSITION
from synclane.functions.time import utc_date
from synclane.sinks.topic import path_exists
from synclane.sources.topic import LogSource, read_topic_stream

ARCHIVE_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string, day date, batch string"
#: Records are written in stretches of this many offsets, so that a file holds few days.
STRETCH = 1 << 20


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records with their ``day``; filters on ``topic`` and ``day`` open only those folders."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def add_to_archive(batch: DataFrame, path: str, name: str) -> None:
    """Add the records of ``batch`` that the archive lacks; adding them again under the same ``name`` changes nothing.

    Only positions of the topics and days that the batch holds are read from the archive.
    """
    records = batch.withColumn("day", utc_date(F.col("timestamp")))
    days = records.select("topic", "day").distinct()
    others = read_archive(batch.sparkSession, path).where(F.col("batch") != name)
    held = others.join(F.broadcast(days), ["topic", "day"], "left_semi").select(*POSITION)
    stretch = F.floor(F.col("offset") / STRETCH)
    new = (records.join(held, POSITION, "left_anti").withColumn("stretch", stretch).repartition("topic", "partition", "stretch")
           .dropDuplicates([*POSITION, "stretch"]).drop("stretch").withColumn("batch", F.lit(name)))
    (new.sortWithinPartitions("topic", "day", "partition", "offset").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "day", "batch").parquet(path))


def archive_topic(spark: SparkSession, source: LogSource, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the records that the log holds now, undecodable ones too, and return the whole archive."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_to_archive(batch, path, f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}")

    query = (read_topic_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_archive(spark, path)


def archive_report(archive: DataFrame) -> DataFrame:
    """What each topic and day holds: records, those without a value, and the values' bytes and sum of CRC-32 checksums."""
    return archive.groupBy("topic", "day").agg(
        F.count("*").alias("records"), F.count_if(F.col("value").isNull()).alias("without_value"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.coalesce(F.sum(F.crc32("value")), F.lit(0)).cast("long").alias("value_sum"))
