"""Upsert and latest-record rules over small logs built here."""

import pytest
from pyspark.sql import functions as F

from synclane.contract import ITEM_CONTRACT
from synclane.plans.sync import sync_changes

TS = "2026-10-01 00:00:0{}"


def log(spark, records):
    rows = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()),
             "catalog.item.v1", p, o) for k, v, p, o in records]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    return df.withColumn("timestamp", F.to_timestamp(F.lit("2026-10-01 00:00:00")) + F.expr("make_interval(0,0,0,0,0,0,offset)"))


def empty_target(spark):
    return spark.createDataFrame([], ITEM_CONTRACT.schema())


def test_higher_offset_wins_even_with_older_update_time(spark):
    recs = [(None, '{"itemId":"A","status":"X","lastUpdateDte":"2026-10-05T00:00:00"}', 0, 1),
            (None, '{"itemId":"A","status":"Y","lastUpdateDte":"2026-09-01T00:00:00"}', 0, 2)]
    out = sync_changes(log(spark, recs), empty_target(spark), ITEM_CONTRACT, "2026-11-01 00:00:00").collect()
    assert [r["status"] for r in out] == ["Y"]


def test_key_only_record_resets_other_columns(spark):
    recs = [(None, '{"itemId":"A","status":"X","phaseId":4,"shortDsc":"full"}', 0, 1),
            (None, '{"itemId":"A"}', 0, 2)]
    r = sync_changes(log(spark, recs), empty_target(spark), ITEM_CONTRACT, "2026-11-01 00:00:00").first()
    assert (r["status"], r["phase_id"], r["short_dsc"], r["pack_qty"]) == ("A", 1, "N/A", None)


def test_undecodable_newest_keeps_previous(spark):
    recs = [(None, '{"itemId":"A","status":"X"}', 0, 1), (None, '{"itemId":"A","itemLevel":"x"}', 0, 2)]
    r = sync_changes(log(spark, recs), empty_target(spark), ITEM_CONTRACT).first()
    assert r["status"] == "X"


def test_deleted_flag_is_stored_and_empty_string_kept(spark):
    recs = [(None, '{"itemId":"A","actionInd":"D","vpnNo":""}', 0, 1)]
    r = sync_changes(log(spark, recs), empty_target(spark), ITEM_CONTRACT).first()
    assert (r["action_ind"], r["vpn_no"]) == ("D", "")


def test_records_without_key_stay_two_rows_after_replay(spark):
    recs = [(None, '{"status":"X"}', 0, 1), (None, '{"status":"Y"}', 1, 1)]
    once = sync_changes(log(spark, recs), empty_target(spark), ITEM_CONTRACT)
    twice = sync_changes(log(spark, recs), once, ITEM_CONTRACT)
    assert twice.count() == 2 and twice.select("item_id").distinct().count() == 2


def test_constant_default_without_value_leaves_null(spark):
    from dataclasses import replace

    from synclane.contract import Contract
    from synclane.operators.clean import apply_defaults
    fields = tuple(replace(f, default_value=None) if f.name == "status" else f for f in ITEM_CONTRACT.fields)
    contract = Contract(fields, ITEM_CONTRACT.key)
    row = spark.createDataFrame([], ITEM_CONTRACT.schema()).unionByName(
        spark.createDataFrame([("A",)], "item_id string"), allowMissingColumns=True)
    got = apply_defaults(row, contract, "2026-11-01 00:00:00").first()
    assert got["status"] is None and got["vat_cde"] == "S"
