"""The archive of the log: every record once, whatever the order and repetition of its files."""

import zlib

from pyspark.sql import functions as F

from synclane.sources.topic import LogSource
from synclane.streaming.archive import add_to_archive, archive_report, archive_topic, read_archive

DAY = 86_400
SCHEMA = "key binary, value binary, topic string, partition int, offset long, second long"


def record(offset, day, topic="t", partition=0):
    value = None if offset % 5 == 0 else b"" if offset % 7 == 0 else f"värde {offset}".encode()
    return (None, value and bytearray(value), topic, partition, offset, day * DAY + offset)


def log(spark, records):
    return spark.createDataFrame(records, SCHEMA).withColumn("timestamp", F.timestamp_seconds("second")).drop("second")


def expected(records):
    found = {}
    for _, value, topic, _, _, second in set((r[0], r[1] and bytes(r[1]), *r[2:]) for r in records):
        row = found.setdefault((topic, second // DAY), [0, 0, 0, 0])
        row[0] += 1
        row[1] += value is None
        row[2] += len(value or b"")
        row[3] += zlib.crc32(value or b"")
    return found


def report(archive):
    rows = archive_report(archive).withColumn("n", F.unix_date("day")).collect()
    return {(r["topic"], r["n"]): [r["records"], r["without_value"], r["value_bytes"], r["value_sum"]] for r in rows}


def test_every_record_is_archived_once(spark, tmp_path):
    folder, archive = f"{tmp_path}/log", f"{tmp_path}/archive"

    def arrive(*records):
        log(spark, list(records)).coalesce(1).write.mode("append").parquet(folder)

    def run(checkpoint):
        return report(archive_topic(spark, LogSource(folder), archive, f"{tmp_path}/{checkpoint}", max_files_per_trigger=1))

    first = [record(o, 3) for o in range(30)] + [record(4, 3), record(4, 3)] + [record(9, 3, "123", 1)]
    arrive(*first)
    assert run("one") == expected(first)
    late = [record(o, 2) for o in range(40, 50)] + [record(50, 3), record(7, 3)]  # an earlier day, and a record sent again
    arrive(*late)
    assert run("one") == expected(first + late)
    assert run("one") == expected(first + late)
    assert run("two") == expected(first + late)  # the whole log again, without its checkpoint
    kept = read_archive(spark, archive).where("topic = 't' AND offset = 1").collect()
    assert [(bytes(r["value"]), r["timestamp"].second) for r in kept] == [("värde 1".encode(), 1)]


def test_a_batch_added_again_changes_nothing(spark, tmp_path):
    records = [record(o, o % 3) for o in range(20)]
    for _ in range(2):
        add_to_archive(log(spark, records), f"{tmp_path}/archive", "batch-1")
        assert report(read_archive(spark, f"{tmp_path}/archive")) == expected(records)
    assert read_archive(spark, f"{tmp_path}/none").count() == 0
