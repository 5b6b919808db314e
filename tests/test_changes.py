"""Jobs over change records, on small hand-made logs and tables with stated results."""

import datetime as dt

from pyspark.sql import functions as F

from synclane.contract import ENVELOPE_SCHEMA, ITEM_CONTRACT
from synclane.operators.records import decode_records
from synclane.plans.changes import changed_columns, overwritten_updates, undeclared_fields
from synclane.plans.families import trace_to_top


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 10, day)


def log_of(spark, *records):
    """Records of (partition, offset, value, day) in topic t."""
    return spark.createDataFrame([(None, bytearray(v.encode()), "t", p, o, at(day)) for p, o, v, day in records], ENVELOPE_SCHEMA)


def test_changed_columns(spark, tmp_path):
    log = log_of(spark, (0, 1, '{"itemId":"A","status":"x","vatRate":1.50}', 1), (0, 4, '{"itemId":"A","status":"X","vatRate":"1.5"}', 1),
                 (0, 4, '{"itemId":"A","status":"X","vatRate":"1.5"}', 1), (0, 5, "42", 1), (0, 6, '{"itemId":"B","status":"x"}', 1),
                 (0, 70_000, '{"itemId":"A","status":"X","vatRate":1.5}', 1), (0, 70_001, '{"itemId":"A"}', 1), (1, 7, '{"itemId":"A"}', 1),
                 (0, 80_000, '{"status":"x"}', 1), (0, 80_001, '{"status":"y"}', 1))
    decode_records(log, ITEM_CONTRACT).write.parquet(f"{tmp_path}/decoded")
    found = {(r["partition"], r["offset"]): (r["item_id"], r["previous_offset"], r["changed"])
             for r in changed_columns(spark.read.parquet(f"{tmp_path}/decoded"), ITEM_CONTRACT).collect()}
    names = [c for c in ITEM_CONTRACT.names if c in ("status", "vat_rate")]
    assert found == {(0, 4): ("A", 1, ["status"]), (0, 70_000): ("A", 4, []), (0, 70_001): ("A", 70_000, names)}


def test_newest_change_overwritten_by_an_older_one(spark):
    value = lambda item, day: f'{{"itemId":"{item}","lastUpdateDte":"2026-09-{day:02}T00:00"}}'
    log = log_of(spark, (0, 1, value("A", 9), 1), (0, 2, value("A", 3), 2), (0, 2, value("A", 3), 2),  # A ends with the older one
                 (0, 3, value("B", 1), 1), (0, 4, value("B", 2), 1), (0, 5, value("C", 5), 1), (0, 6, '{"itemId":"C"}', 2),
                 (1, 1, value("D", 8), 1), (0, 7, value("D", 7), 3), (0, 8, value("E", 1), 1))
    found = {(r["item_id"], r["kept_update"].day, r["newest_update"].day, r["partition"], r["offset"])
             for r in overwritten_updates(log, ITEM_CONTRACT).collect()}
    assert found == {("A", 3, 9, 0, 1), ("D", 7, 8, 1, 1)}


def test_undeclared_fields(spark):
    log = log_of(spark, (0, 1, '{"itemId":"A","new":1,"new":2,"in":{"deep":1}}', 5), (0, 1, '{"itemId":"A","new":1,"new":2,"in":{"deep":1}}', 5),
                 (0, 2, "{new:null,'ITEMID':'x','\\u0061b ':1}", 3), (0, 3, '{"new":', 1))
    found = {tuple(r) for r in undeclared_fields(log, ITEM_CONTRACT).collect()}
    assert found == {("new", None, 2, at(3), at(5)), ("in", None, 1, at(5), at(5)), ("ITEMID", "itemId", 1, at(3), at(3)), ("ab ", None, 1, at(3), at(3))}


def test_trace_to_top(spark):
    chain = [(f"n{i}", f"n{i + 1}" if i < 20 else None) for i in range(21)]
    rows = chain + [("a", "gone"), ("b", "a"), ("s", "s"), ("x", "y"), ("y", "z"), ("z", "x"), ("w", "x"), ("N0", "n20 ")]
    found = {r["item_id"]: tuple(r)[1:] for r in trace_to_top(spark.createDataFrame(rows, "item_id string, item_parent string")).collect()}
    expected = {f"n{i}": ("n20", 20 - i, "top") for i in range(21)}
    expected |= {"a": ("a", 0, "missing"), "b": ("a", 1, "missing"), "N0": ("N0", 0, "missing")}
    assert found == expected | {k: (None, None, "cycle") for k in "sxyzw"}
