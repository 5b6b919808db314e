"""Profiles of the source item table: missing values, values the target would refuse, and
references to items that do not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import Contract
from synclane.operators.records import _q
from synclane.plans.catalog import ItemTables

REFERENCE_COLUMNS = ("item_parent", "item_grandparent")

ORPHAN_PARENT_REFS_SQL = """
WITH refs AS (
  SELECT item_id, 'item_parent' AS ref_column, item_parent AS ref_value FROM item_source WHERE item_parent IS NOT NULL
  UNION ALL
  SELECT item_id, 'item_grandparent', item_grandparent FROM item_source WHERE item_grandparent IS NOT NULL)
SELECT r.item_id, r.ref_column, r.ref_value FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM item_source s WHERE s.item_id = r.ref_value)
"""


def null_profile(df: DataFrame, contract: Contract) -> DataFrame:
    """Per column: rows, NULLs, empty strings (NULL for non-string columns) and whether the
    column has a default."""
    aggs = ["count(1) AS n"]
    for i, f in enumerate(contract.fields):
        c = _q(f.name)
        aggs.append(f"count_if({c} IS NULL) AS z{i}")
        aggs.append(f"count_if({c} = '') AS e{i}" if f.is_string else f"CAST(NULL AS bigint) AS e{i}")
    totals = df.agg(*[F.expr(a) for a in aggs])
    stack = ", ".join(
        f"'{f.name}', {f.ordinal}, z{i}, e{i}, {str(f.default_kind is not None).lower()}"
        for i, f in enumerate(contract.fields))
    return totals.selectExpr(
        "n", f"stack({len(contract.fields)}, {stack}) AS (column_name, ordinal, nulls, empties, has_default)"
    ).selectExpr("column_name", "CAST(ordinal AS int) AS ordinal", "n AS rows", "nulls", "empties", "has_default")


def item_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and empty values per column of the source item table, next to its default."""
    t = ItemTables(spark, base_dir)
    return null_profile(t.source(), t.contract)


def conformance_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per (key, column) whose value breaks the target's length rule: a string longer
    than its limit in code points, or an exactly-one-character column of another length."""
    key = contract.key[0]
    checks = []
    for f in contract.fields:
        if not f.is_string or f.max_length is None:
            continue
        c = _q(f.name)
        bad = f"char_length({c}) <> 1" if f.exact_length else f"char_length({c}) > {f.max_length}"
        checks.append(f"CASE WHEN {c} IS NOT NULL AND {bad} THEN named_struct('column_name', '{f.name}', "
                      f"'value_length', CAST(char_length({c}) AS int), 'max_length', {f.max_length}) END")
    found = df.selectExpr(_q(key), f"array_compact(array({', '.join(checks)})) AS _v")
    return found.where(F.size("_v") > 0).select(key, F.explode("_v").alias("v")).select(
        key, "v.column_name", "v.value_length", F.col("v.max_length").cast("int").alias("max_length"))


def sink_conformance_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source values the target table's column limits would refuse."""
    t = ItemTables(spark, base_dir)
    return conformance_violations(t.source(), t.contract)


def orphan_references(df: DataFrame, key: str = "item_id", columns=REFERENCE_COLUMNS) -> DataFrame:
    """References (such as parent ids) that name no row's key.

    A popular parent can hold a large share of the references; the anti join's skewed side is
    the reference side, which adaptive execution splits.
    """
    stacked = ", ".join(f"'{c}', {_q(c)}" for c in columns)
    refs = df.selectExpr(_q(key), f"stack({len(columns)}, {stacked}) AS (ref_column, ref_value)")
    refs = refs.where(F.col("ref_value").isNotNull())
    keys = df.select(F.col(key).alias("ref_value")).where(F.col("ref_value").isNotNull())
    return refs.join(keys, "ref_value", "left_anti").select(key, "ref_column", "ref_value")


def orphan_parent_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent and grandparent references in the source item table that name no item."""
    t = ItemTables(spark, base_dir)
    return orphan_references(t.source())
