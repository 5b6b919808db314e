"""Key-by-key comparison of the source and target item tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import Contract
from synclane.operators.records import _q
from synclane.plans.catalog import ItemTables

STATES = ("only_source", "only_sink", "same", "differs")


def _diff_sql(contract: Contract, left: str, right: str) -> str:
    flags = [f"CASE WHEN NOT ({left}.{_q(c)} <=> {right}.{_q(c)}) THEN '{c}' END"
             for c in contract.names if c not in contract.key]
    return f"array_compact(array({', '.join(flags)}))"


def reconcile(source: DataFrame, target: DataFrame, contract: Contract) -> DataFrame:
    """One row per key of either table: its state and the columns whose values differ.

    Values are equal when both are NULL or both hold the same value; strings compare exactly.
    """
    key = contract.key[0]
    s = source.select(*contract.names, F.lit(True).alias("_in")).alias("s")
    t = target.select(*contract.names, F.lit(True).alias("_in")).alias("t")
    joined = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "full_outer")
    diff = _diff_sql(contract, "s", "t")
    return joined.selectExpr(
        f"coalesce(s.{_q(key)}, t.{_q(key)}) AS {_q(key)}",
        "s._in IS NOT NULL AS _s", "t._in IS NOT NULL AS _t",
        f"CASE WHEN s._in IS NOT NULL AND t._in IS NOT NULL THEN {diff} ELSE array() END AS differing",
    ).selectExpr(
        _q(key),
        "CASE WHEN NOT _t THEN 'only_source' WHEN NOT _s THEN 'only_sink' "
        "WHEN size(differing) = 0 THEN 'same' ELSE 'differs' END AS state",
        "CAST(differing AS array<string>) AS differing")


def reconcile_source_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key of either table: only_source, only_sink, same or differs, with differing columns."""
    t = ItemTables(spark, base_dir)
    return reconcile(t.source(), t.sink(), t.contract)


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys per reconciliation state, zeros included."""
    t = ItemTables(spark, base_dir)
    states = reconcile(t.source(), t.sink(), t.contract)
    counts = states.agg(*[F.count_if(F.col("state") == s).alias(s) for s in STATES])
    stack = ", ".join(f"'{s}', `{s}`" for s in STATES)
    return counts.selectExpr(f"stack({len(STATES)}, {stack}) AS (state, keys)")


def column_drift(source: DataFrame, target: DataFrame, contract: Contract) -> DataFrame:
    """Per non-key column, over keys in both tables: how many disagree and how many are NULL."""
    key = contract.key[0]
    s = source.select(*contract.names).alias("s")
    t = target.select(*contract.names).alias("t")
    both = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "inner")
    cols = [f for f in contract.fields if f.name not in contract.key]
    aggs = []
    for i, f in enumerate(cols):
        c = _q(f.name)
        aggs += [f"count_if(NOT (s.{c} <=> t.{c})) AS d{i}", f"count_if(s.{c} IS NULL) AS s{i}",
                 f"count_if(t.{c} IS NULL) AS t{i}"]
    totals = both.agg(*[F.expr(a) for a in aggs])
    stack = ", ".join(f"'{f.name}', {f.ordinal}, d{i}, s{i}, t{i}" for i, f in enumerate(cols))
    return totals.selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, ordinal, differing, source_nulls, sink_nulls)"
    ).selectExpr("column_name", "CAST(ordinal AS int) AS ordinal", "differing", "source_nulls", "sink_nulls")


def column_drift_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item column, keys in both tables whose values disagree, and NULLs on each side."""
    t = ItemTables(spark, base_dir)
    return column_drift(t.source(), t.sink(), t.contract)
