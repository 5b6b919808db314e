"""The item tables of one dataset folder, read with their schemas.

A dataset folder holds ``item_source`` (the operational table), ``item_sink`` (the target left by
earlier syncs), ``item_messages`` (the item topic's log), ``item_consumed`` (the consumption
history), ``item_seed_batch`` (a re-runnable seed load) and ``field_rules`` (the column contract),
each a Parquet file or a folder of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from synclane.contract import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, Contract
from synclane.operators.records import decode_records
from synclane.session import tune_for_wide_plans
from synclane.sources.tables import scan_table
from synclane.sources.topic import LogSource

ITEM_TOPIC = "catalog.item.v1"
CONSUMED_SCHEMA = ("item_id string, consumer_group string, kafka_topic string, kafka_partition int, "
                   "kafka_offset bigint, short_dsc string, status string, consumed_at timestamp_ntz")


class ItemTables:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base = base_dir.rstrip("/")
        tune_for_wide_plans(spark)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """The table's path as a pattern: a stream reads a plain path only if it is a folder, a pattern also if it names one file."""
        return self.path("{" + name + "}")

    @cached_property
    def contract(self) -> Contract:
        return Contract.from_rules(self.spark.read.parquet(self.path("field_rules")))

    def rules(self) -> DataFrame:
        return self.spark.read.parquet(self.path("field_rules"))

    def source(self) -> DataFrame:
        return scan_table(self.spark, self.path("item_source"), self.contract)

    def sink(self) -> DataFrame:
        return scan_table(self.spark, self.path("item_sink"), self.contract)

    def seed_batch(self) -> DataFrame:
        return scan_table(self.spark, self.path("item_seed_batch"), self.contract)

    def messages(self) -> DataFrame:
        """The log.  Decoding costs far more per row than reading, so a log that the scan splits
        into fewer tasks than the cluster runs at once is first spread over that many tasks; a
        large log already has many splits and is read as it is."""
        log = self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path("item_messages")).select(*ENVELOPE_COLUMNS)
        slots = self.spark.sparkContext.defaultParallelism
        if log.rdd.getNumPartitions() < slots:
            log = log.repartition(slots)
        return log

    @property
    def log_source(self) -> LogSource:
        """The log as a topic source, for streaming reads."""
        return LogSource(path=self.stream_path("item_messages"))

    def consumed(self) -> DataFrame:
        return self.spark.read.schema(CONSUMED_SCHEMA).parquet(self.path("item_consumed"))

    def decoded(self) -> DataFrame:
        return decode_records(self.messages(), self.contract)
