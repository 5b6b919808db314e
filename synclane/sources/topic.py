"""Reading a topic: either a Kafka topic or a folder of Parquet files holding the log envelope.

The envelope is the Kafka source's row: ``key``, ``value`` (both bytes), ``topic``, ``partition``,
``offset`` and ``timestamp``.  A Parquet-backed topic keeps those columns, so the same
transformations run on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from synclane.contract import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


@dataclass(frozen=True)
class LogSource:
    """Where a topic's records live.

    ``path`` is a folder of envelope Parquet files (``glob`` narrows it to some files, such as a
    single exported log file), or, with ``kafka_servers`` set, the topic names are subscribed on
    that Kafka cluster and ``path`` is unused.  ``records_per_batch`` bounds each micro-batch of a
    Kafka stream, so that a long backlog is not read at once.
    """

    path: str = ""
    glob: str | None = None
    topics: tuple[str, ...] = ()
    kafka_servers: str | None = None
    records_per_batch: int = 5_000_000
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.kafka_servers is not None


def kafka_options(source: LogSource, stream: bool) -> dict[str, str]:
    """Reader options for the whole topic: up to its present end, or as a stream of bounded batches."""
    extent = {"maxOffsetsPerTrigger": str(source.records_per_batch)} if stream else {"endingOffsets": "latest"}
    return {"kafka.bootstrap.servers": source.kafka_servers, "subscribe": ",".join(source.topics),
            "startingOffsets": "earliest", **extent, **source.options}


def read_topic(spark: SparkSession, source: LogSource) -> DataFrame:
    """The whole log as a batch DataFrame of envelope rows."""
    if source.is_kafka:
        return spark.read.format("kafka").options(**kafka_options(source, False)).load().select(*ENVELOPE_COLUMNS)
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(source.path).select(*ENVELOPE_COLUMNS)


def read_topic_stream(spark: SparkSession, source: LogSource,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as an unbounded stream, from the earliest record.

    A Parquet-backed topic is read file by file in file-modification order, so chunks must be
    written one after another in offset order.
    """
    if source.is_kafka:
        return spark.readStream.format("kafka").options(**kafka_options(source, True)).load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(source.path).select(*ENVELOPE_COLUMNS)
