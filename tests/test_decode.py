"""Decoding cases: what the reader accepts, what it refuses and why."""

import pytest
from pyspark.sql import functions as F

from synclane.contract import ITEM_CONTRACT
from synclane.operators.records import decode_records, encode_records
from synclane.plans.publish import roundtrip_failures

CASES = [
    ("{}", None),
    ('{"itemId":"A1"}', None),
    ("", "no_value"),
    (None, "no_value"),
    ("null", "not_an_object"),
    ("42", "not_an_object"),
    ("[]", "not_an_object"),
    ('[{"itemId":"A1"}]', "not_an_object"),
    ('{"itemId":"A1"', "not_an_object"),
    ('{"itemId":"A1"} trailing', "not_an_object"),
    ('{"itemId":"A1","status":ACTIVE}', "not_an_object"),
    ('{"itemId":"A1"}],[1}', "not_an_object"),
    ('{"itemId":"A1"},{}],[{}', "not_an_object"),
    ('{"itemId":"A1"},{"itemId":"A2"}', "not_an_object"),
    ('{"itemId":"A1"}],"_all":[{"itemId":"A2"}', "not_an_object"),
    ("  \n", "no_value"),
    ('{"itemId":"A1","shortDsc":12.50,"vpnNo":1e3,"itemLongDesc":"a \\"7.0\\" b","packQty":2.50}', None),
    ("{itemId:'A 1.0',shortDsc:-0.10}", None),
    ('{"itemId":"A1","promoFlag":"Y","ItemLevel":"9"}', None),
    ("{'itemId':'A1','shortDsc':'Single quoted'}", None),
    ('{itemId:"A1",itemLevel:2}', None),
    ('{"itemId":"A1","itemLevel":"7"}', None),
    ('{"itemId":"A1","itemLevel":7.0}', None),
    ('{"itemId":"A1","itemLevel":7.5}', "bad_field"),
    ('{"itemId":"A1","itemLevel":"x"}', "bad_field"),
    ('{"itemId":"A1","supplierNo":3000000000}', "bad_field"),
    ('{"itemId":"A1","shortDsc":12}', None),
    ('{"itemId":"A1","vpnNo":true}', None),
    ('{"itemId":"A1","shortDsc":{"en":"Tea"}}', "bad_field"),
    ('{"itemId":"A1","shortDsc":{"en":"Tea","en":"Tee"}}', "bad_field"),
    ('{"itemId":"A1","shortDsc":"{\\"en\\":1.50}","supplierNo":7e0}', None),
    ('{"itemId":"A1","actionInd":""}', "bad_field"),
    ('{"itemId":"A1","actionInd":"YES"}', "bad_field"),
    ('{"itemId":"A1","sellableInd":""}', None),
    ('{"itemId":"A1","packQty":"1.5"}', None),
    ('{"itemId":"A1","stdStaticMass":1.23456}', None),
    ('{"itemId":"A1","vatRate":100.0}', None),
    ('{"itemId":"A1","createDte":"2024-01-01T10:00:00"}', None),
    ('{"itemId":"A1","createDte":"2026-10-02T11:00"}', None),
    ('{"itemId":"A1","createDte":"2026-10-02T11:00:05.123456789"}', None),
    ('{"itemId":"A1","createDte":"2024-01-01 10:00:00"}', "bad_field"),
    ('{"itemId":"A1","createDte":"2024-01-01"}', "bad_field"),
    ('{"itemId":"A1","createDte":"2024-01-01T10:00:00Z"}', "bad_field"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, None if v is None else bytearray(v.encode())) for i, (v, _) in enumerate(CASES)]
    env = spark.createDataFrame(rows, "offset bigint, value binary")
    return {r["offset"]: r for r in decode_records(env, ITEM_CONTRACT, keep=["offset"]).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(decoded, i):
    assert decoded[i]["reject_reason"] == CASES[i][1], CASES[i][0]


def test_values(decoded):
    by_text = {CASES[i][0]: r for i, r in decoded.items()}
    assert str(by_text['{"itemId":"A1","createDte":"2026-10-02T11:00"}']["create_dte"]) == "2026-10-02 11:00:00"
    assert str(by_text['{"itemId":"A1","createDte":"2026-10-02T11:00:05.123456789"}']["create_dte"]) == "2026-10-02 11:00:05.123456"
    assert by_text['{"itemId":"A1","itemLevel":"7"}']["item_level"] == 7
    assert by_text['{"itemId":"A1","itemLevel":7.0}']["item_level"] == 7
    assert by_text['{"itemId":"A1","shortDsc":12}']["short_dsc"] == "12"
    assert by_text['{"itemId":"A1","vpnNo":true}']["vpn_no"] == "true"
    assert str(by_text['{"itemId":"A1","packQty":"1.5"}']["pack_qty"]).startswith("1.5")
    assert by_text["{'itemId':'A1','shortDsc':'Single quoted'}"]["short_dsc"] == "Single quoted"
    assert by_text['{"itemId":"A1","promoFlag":"Y","ItemLevel":"9"}']["item_level"] is None
    assert by_text["{}"]["item_id"] is None
    exact = by_text['{"itemId":"A1","shortDsc":12.50,"vpnNo":1e3,"itemLongDesc":"a \\"7.0\\" b","packQty":2.50}']
    assert (exact["short_dsc"], exact["vpn_no"], exact["item_long_desc"]) == ("12.50", "1e3", 'a "7.0" b')
    assert exact["pack_qty"] == 2.5
    both = by_text['{"itemId":"A1","shortDsc":"{\\"en\\":1.50}","supplierNo":7e0}']
    assert (both["short_dsc"], both["supplier_no"]) == ('{"en":1.50}', 7)
    assert by_text["{itemId:'A 1.0',shortDsc:-0.10}"]["short_dsc"] == "-0.10"


def test_repeated_field_last_wins(spark):
    env = spark.createDataFrame([(bytearray(b'{"itemId":"A","itemId":"B"}'),)], "value binary")
    assert decode_records(env, ITEM_CONTRACT, keep=[]).first()["item_id"] == "B"


def test_encode_then_decode_round_trips(spark):
    # One hand-made row with a distinct value in every column, to catch swapped fields.
    values = {}
    for i, f in enumerate(ITEM_CONTRACT.fields):
        if f.is_string:
            values[f.name] = "Z" if f.max_length == 1 else f"v{i} é"
        elif f.is_integral:
            values[f.name] = 1000 + i
        elif f.is_decimal:
            values[f.name] = f"{i}.5"
        else:
            values[f.name] = f"2024-01-{i % 28 + 1:02d} 10:{i % 60:02d}:07.25"
    row = spark.createDataFrame([tuple(str(values[n]) for n in ITEM_CONTRACT.names)],
                                ", ".join(f"{n} string" for n in ITEM_CONTRACT.names))
    typed = row.select(*[F.col(f.name).cast(f.spark_type).alias(f.name) for f in ITEM_CONTRACT.fields])
    for keep in (True, False):
        enc = encode_records(typed, ITEM_CONTRACT, keep_nulls=keep).select(F.col("value").cast("binary").alias("value"))
        back = decode_records(enc, ITEM_CONTRACT, keep=[]).first()
        original = typed.first()
        assert back["reject_reason"] is None
        for f in ITEM_CONTRACT.fields:
            assert back[f.name] == original[f.name], f.name


def test_round_trip_compares_each_row_without_a_join(spark):
    rows = spark.createDataFrame([("same", "Y", 7), ("flag", "", 7), ("same", "", 8)], "item_id string, action_ind string, prefix int")
    rows = rows.select(*(f.name if f.name in rows.columns else F.lit(None).cast(f.spark_type).alias(f.name) for f in ITEM_CONTRACT.fields))
    found = roundtrip_failures(rows, ITEM_CONTRACT)
    assert sorted((r["item_id"], r["reject_reason"], r["differing"]) for r in found.collect()) == [
        ("flag", "bad_field", []), ("same", "bad_field", [])]
    assert "Join" not in found._jdf.queryExecution().toString()


def test_plain_records_are_parsed_into_their_types(spark):
    log = spark.createDataFrame([('{"itemId":"A1","itemLevel":7}',), ('{"itemId":"A2","itemLevel":"8"}',)], "value string")
    levels = decode_records(log, ITEM_CONTRACT, keep=[]).select("item_id", "item_level")
    assert sorted(map(tuple, levels.collect())) == [("A1", 7), ("A2", 8)]
    assert "StructField(itemLevel,IntegerType,true)" in levels._jdf.queryExecution().optimizedPlan().toString()
