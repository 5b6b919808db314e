"""Queries compared with DuckDB SQL that states their result, over the sf0.01 tables."""

import os

import duckdb
import pytest

from synclane.plans import browse, consumption, log_health, profile, publish

TABLES = ["item_source", "item_sink", "item_messages", "item_consumed", "item_seed_batch", "field_rules"]

PAIRS = {
    "count_items": (browse.count_items, browse.COUNT_ITEMS_SQL),
    "count_keyed_items": (browse.count_keyed_items, browse.COUNT_KEYED_ITEMS_SQL),
    "page_info_default": (browse.page_info_default, browse.PAGE_INFO_DEFAULT_SQL),
    "page_index_items": (browse.page_index_items, browse.PAGE_INDEX_ITEMS_SQL),
    "split_items_halves": (publish.split_items_halves, publish.SPLIT_ITEMS_HALVES_SQL),
    "consumer_lag": (consumption.consumer_lag_job, consumption.CONSUMER_LAG_SQL),
    "unconsumed_backlog_per_group": (consumption.unconsumed_backlog_per_group,
                                     consumption.UNCONSUMED_BACKLOG_PER_GROUP_SQL),
    "duplicate_consumption": (consumption.duplicate_consumption, consumption.DUPLICATE_CONSUMPTION_SQL),
    "orphan_consumption_rows": (consumption.orphan_consumption_rows, consumption.ORPHAN_CONSUMPTION_ROWS_SQL),
    "orphan_parent_refs": (profile.orphan_parent_refs, profile.ORPHAN_PARENT_REFS_SQL),
    "redelivered_records": (log_health.redelivered_records, log_health.REDELIVERED_RECORDS_SQL),
}


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, sf001, duck, name):
    fn, sql = PAIRS[name]
    got = fn(spark, sf001)
    want = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == got.columns
    assert _rows(got.collect()) == _rows(want)
