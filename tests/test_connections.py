"""What is sent to Kafka and to databases, checked without a server."""

import pytest
from synclane.sinks.jdbc import merge_statement
from synclane.sources.ranges import KeyRange, key_ranges, scan_ranges
from synclane.sources.topic import LogSource, kafka_options


class Tables:
    """Stands in for a database: it keeps staged rows in memory and merges them as the statement says."""

    dialect = "mysql"

    def __init__(self, failures=0):
        self.failures, self.staged, self.rows, self.merges = failures, {}, {}, 0

    def write(self, rows, table):
        self.staged[table] = rows.collect()

    def execute(self, spark, statement):
        if statement.startswith("DROP"):
            self.staged.pop(statement.split()[-1], None)
            return
        if self.failures:
            self.failures -= 1
            raise ConnectionError("lost")
        self.merges += 1
        table = statement.split(" FROM ")[1].split()[0]
        self.rows |= {r["item_id"]: r["status"] for r in self.staged[table]}


def test_kafka_streams_are_read_in_bounded_batches():
    source = LogSource(topics=("a", "b"), kafka_servers="broker:9092", records_per_batch=500, options={"failOnDataLoss": "false"})
    common = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert kafka_options(source, stream=True) == common | {"maxOffsetsPerTrigger": "500"}
    assert kafka_options(source, stream=False) == common | {"endingOffsets": "latest"}


def test_merge_statements():
    assert merge_statement("item", "s", ["item_id", "status"], ["item_id"], "mysql") == (
        "INSERT INTO item (`item_id`, `status`) SELECT DISTINCT `item_id`, `status` FROM s "
        "ON DUPLICATE KEY UPDATE `status` = VALUES(`status`)")
    assert merge_statement("item", "s", ["a", "b", "c"], ["a", "b"], "postgresql") == (
        'INSERT INTO item ("a", "b", "c") SELECT DISTINCT "a", "b", "c" FROM s '
        'ON CONFLICT ("a", "b") DO UPDATE SET "c" = EXCLUDED."c"')
    with pytest.raises(ValueError):
        merge_statement("item", "s", ["a"], ["a"], "other")


@pytest.mark.parametrize("count", [0, 1, 5, 16, 1000])
def test_key_ranges_hold_every_row_once(spark, count):
    """Keys with quotes, backslashes, blanks and letters of other scripts, made up for the test."""
    keys = ["O'Neil", "a\\b", "a\\'", "", " ", "é", "日本", "𝒳", 'q"q', "a%", "A", "a", "a ", "--", ";", "\\"]
    keys = (keys + [f"item {i * 7919 % 1000:04d}" for i in range(1000)])[:count]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * (count == 5), "item_id string")
    ranges = key_ranges(df, "item_id", 16)
    assert len(ranges) == max(1, min(16, count))
    assert (ranges[0].from_key, ranges[-1].to_key) == (None, None)
    assert all(a.to_key == b.from_key for a, b in zip(ranges, ranges[1:]))
    rows = scan_ranges(df.where, ranges, "item_id").collect()
    assert sorted(r["item_id"] or "" for r in rows) == sorted(r["item_id"] or "" for r in df.collect())
    for r in ranges:
        own = [row["item_id"] for row in rows if row["range_no"] == r.number and row["item_id"] is not None]
        assert all((r.from_key is None or k >= r.from_key) and (r.to_key is None or k < r.to_key) for k in own)
        assert count == 0 or 0 < len(own) <= 2 * -(-count // 16)


def test_range_conditions_of_databases():
    middle = KeyRange(2, "a\\'b", "日本")
    assert middle.condition("item_id", "postgresql") == (
        "\"item_id\" COLLATE \"C\" >= 'a\\''b' AND \"item_id\" COLLATE \"C\" < '日本'")
    assert middle.condition("item_id", "sqlserver") == (
        "[item_id] COLLATE Latin1_General_100_BIN2 >= N'a\\''b' AND [item_id] COLLATE Latin1_General_100_BIN2 < N'日本'")
    compared = "CAST(CONVERT(`item_id` USING utf8mb4) AS BINARY)"
    assert middle.condition("item_id", "mysql") == f"{compared} >= 'a\\\\''b' AND {compared} < '日本'"
    assert KeyRange(1, None, "b").condition("item_id", "mysql") == f"({compared} < 'b' OR item_id IS NULL)"
    with pytest.raises(ValueError):
        middle.condition("item_id", "other")
