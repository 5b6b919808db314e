"""Paging, halves and first rows over small tables built here."""

import pytest
from pyspark.sql import functions as F

from synclane.operators.ordering import first_n, index_in_order, last_page, number_rows, page, page_info, split_halves
from synclane.sinks.export import export_in_order, read_export, read_page


def keys(spark, n):
    # Keys in mixed case and with blanks sort by code point.
    rows = [(f"K{i:04d}",) for i in range(n)]
    return spark.createDataFrame(rows, "item_id string")


@pytest.mark.parametrize("total,page_no,size,rows,pages,first,last", [
    (200, 0, 15, 15, 14, True, False),
    (200, 13, 15, 5, 14, False, True),
    (200, 14, 15, 0, 14, False, True),
    (200, 0, 0, 0, 1, True, True),
    (0, 0, 15, 0, 0, True, True),
])
def test_paging(spark, total, page_no, size, rows, pages, first, last):
    df = keys(spark, total)
    got = page(df, "item_id", page_no, size)
    assert got.count() == rows
    info = page_info(df, "item_id", page_no, size).first()
    assert (info["total_pages"], info["first"], info["last"]) == (pages, first, last)
    assert info["has_next"] == (not last) and info["has_previous"] == (page_no > 0)


@pytest.mark.parametrize("n,first_half", [(0, 0), (1, 0), (5, 2), (100, 50)])
def test_split(spark, n, first_half):
    got = split_halves(keys(spark, n), "item_id").collect()
    assert sum(r["route_group"] == "item_group" for r in got) == first_half
    assert len(got) == n


def test_positions_follow_key_order(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a ", "B", "a", "ä", "10", "9"]], "item_id string")
    got = index_in_order(df, "item_id", partitions=3).orderBy("position").collect()
    assert [r["item_id"] for r in got] == sorted(["b", "a ", "B", "a", "ä", "10", "9"])
    assert [r["position"] for r in got] == list(range(7))


def test_pages_partition_the_export(spark):
    df = keys(spark, 47)
    seen = []
    for p in range(4):
        seen += [r["item_id"] for r in page(df, "item_id", p, 15).orderBy("position").collect()]
    assert seen == sorted(r["item_id"] for r in df.collect())
    deep = page(df, "item_id", 2, 15).orderBy("position").collect()
    assert [r["item_id"] for r in deep] == seen[30:45]


def test_last_page_and_first_n(spark):
    df = keys(spark, 47)
    assert [r["position"] for r in last_page(df, "item_id", 15).orderBy("position").collect()] == [45, 46]
    assert first_n(df, "item_id", 10).agg(F.max("position")).first()[0] == 9


def test_numbers_without_order_are_unique_and_without_gaps(spark):
    numbered = number_rows(spark.range(0, 1000, 1, 7).where("id % 3 = 0 OR id > 800").select(F.col("id").alias("k")))
    rows = numbered.collect()
    assert sorted(r["position"] for r in rows) == list(range(len(rows)))
    assert {r["k"] for r in rows} == {i for i in range(1000) if i % 3 == 0 or i > 800}


def test_deep_pages_of_an_export_open_few_files(spark, tmp_path):
    rows = [(k, i) for i, k in enumerate(["ä", "b", "B", "a ", "a", "", "10", "9", *(f"K{i:03d}" for i in range(300))])]
    df = spark.createDataFrame([*rows, (None, -1)], "item_id string, n int").repartition(5)
    path = f"{tmp_path}/export"
    with_small_files = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export_in_order(df, "item_id", path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_small_files)
    assert spark.read.parquet(f"{path}/files").count() > 2
    ordered = sorted(rows)
    assert [(r["item_id"], r["n"]) for r in read_export(spark, path).orderBy("position").collect()] == ordered
    for page_no in (0, 7, 20, 21):
        got = read_page(spark, path, page_no)
        assert len(got.inputFiles()) - len(spark.read.parquet(f"{path}/files").inputFiles()) <= 2
        got = sorted(got.collect(), key=lambda r: r["position"])
        assert [r["item_id"] for r in got] == [k for k, _ in ordered[page_no * 15:page_no * 15 + 15]]
        assert [r["position"] for r in got] == list(range(page_no * 15, page_no * 15 + len(got)))
    assert read_page(spark, path, 0, 0).count() == 0
    export_in_order(df.where("n = -1"), "item_id", f"{tmp_path}/empty")
    assert read_page(spark, f"{tmp_path}/empty", 0).count() == 0
