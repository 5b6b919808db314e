"""Row-level cleaning: keys, source normalisation, defaults and the sink's column limits.

Every function here is a single narrow projection over the contract's columns, written as SQL
expressions so that an 88-column contract stays cheap to plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.contract import CONSTANT, CURRENT_TIME, GENERATED_ID, Contract, Field, decimal_bounds
from synclane.operators.records import WIDE_DECIMAL, _lit, _q

TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
SINK_REASONS = (TOO_LONG, OUT_OF_RANGE)


def require_key(df: DataFrame, keys: tuple[str, ...] | list[str] = ("item_id",)) -> DataFrame:
    """Rows whose key columns are all set; empty strings count as set."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def _replace(df: DataFrame, contract: Contract, exprs: dict[str, str]) -> DataFrame:
    cols = []
    for c in df.columns:
        cols.append(f"{exprs[c]} AS {_q(c)}" if c in exprs else _q(c))
    return df.selectExpr(*cols)


def normalize_source(df: DataFrame, contract: Contract, strict: bool = False) -> DataFrame:
    """Normalise source rows the way the snapshot publisher reads them.

    NULL integers become 0; an exactly-one-character flag keeps its first character and an empty
    one becomes NULL (``strict=True`` raises instead, as the source reader would fail); every
    other value is unchanged.
    """
    exprs = {}
    for f in contract.fields:
        c = _q(f.name)
        if f.is_integral:
            exprs[f.name] = f"coalesce({c}, CAST(0 AS {f.spark_type}))"
        elif f.is_string and f.exact_length:
            exprs[f.name] = f"CASE WHEN {c} = '' THEN NULL ELSE substring({c}, 1, 1) END"
    if strict:
        empties = [f.name for f in contract.fields if f.is_string and f.exact_length]
        if empties:
            cond = " OR ".join(f"{_q(n)} = ''" for n in empties)
            if df.where(cond).limit(1).count() > 0:
                raise ValueError("an exactly-one-character flag is empty")
    return _replace(df, contract, exprs)


def _as_of_sql(as_of: dt.datetime | str | None) -> str:
    if as_of is None:
        return "localtimestamp()"
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    return f"CAST({_lit(text)} AS timestamp_ntz)"


def apply_defaults(df: DataFrame, contract: Contract, as_of: dt.datetime | str | None = None,
                   id_parts: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Fill NULL columns from the contract: constants, generated ids and the batch time.

    Only NULL is replaced; empty strings and zeros stay.  A generated id is a UUID-shaped hash of
    the record's log position and the column name, so a replayed record gets the same id.  Rows
    without a log position get a random UUID.  ``as_of`` fixes the time used for missing times;
    by default it is the query's local time.
    """
    exprs = {}
    have_position = all(p in df.columns for p in id_parts)
    for f in contract.fields:
        if f.name not in df.columns or f.default_kind is None:
            continue
        c = _q(f.name)
        if f.default_kind == CONSTANT:
            if f.default_value is None:
                continue
            target = WIDE_DECIMAL if (f.is_decimal and _is_wide(df, f)) else f.spark_type
            exprs[f.name] = f"coalesce({c}, CAST({_lit(f.default_value)} AS {target}))"
        elif f.default_kind == GENERATED_ID:
            exprs[f.name] = f"coalesce({c}, {_generated_id_sql(f, have_position, id_parts)})"
        elif f.default_kind == CURRENT_TIME:
            exprs[f.name] = f"coalesce({c}, {_as_of_sql(as_of)})"
    return _replace(df, contract, exprs)


def _is_wide(df: DataFrame, f: Field) -> bool:
    return df.schema[f.name].dataType.simpleString() == WIDE_DECIMAL


def _generated_id_sql(f: Field, have_position: bool, id_parts: tuple[str, ...]) -> str:
    if not have_position:
        return "uuid()"
    parts = ", ".join([f"CAST({_q(p)} AS string)" for p in id_parts] + [_lit(f.name)])
    h = f"md5(concat_ws('/', {parts}))"
    return (f"concat_ws('-', substring({h}, 1, 8), substring({h}, 9, 4), substring({h}, 13, 4), "
            f"substring({h}, 17, 4), substring({h}, 21, 12))")


def generated_id(f_name: str) -> str:
    """SQL of the id :func:`apply_defaults` generates for ``f_name`` from a log position."""
    return _generated_id_sql(Field(f_name, 0, f_name, "string"), True, ("topic", "partition", "offset"))


def sink_fault(df: DataFrame, contract: Contract) -> str:
    """SQL of the first limit of the target table a row breaks, NULL when it fits.

    ``too_long``: a string longer than its limit, counted in Unicode code points.
    ``out_of_range``: a decimal that, rounded half up to the column's scale, does not fit its
    precision (``decimal(6,4)`` needs an absolute value below 100).
    """
    long_checks, range_checks = [], []
    for f in contract.fields:
        c = _q(f.name)
        if f.is_string and f.max_length is not None:
            long_checks.append(f"char_length({c}) > {f.max_length}")
        if f.is_decimal:
            range_checks.append(f"({c} IS NOT NULL AND try_cast({c} AS {f.spark_type}) IS NULL)")
    if "_too_wide" in df.columns:
        range_checks.append("coalesce(size(_too_wide), 0) > 0")
    long_sql = " OR ".join(long_checks) or "false"
    range_sql = " OR ".join(range_checks) or "false"
    return (f"CASE WHEN coalesce({long_sql}, false) THEN '{TOO_LONG}' "
            f"WHEN coalesce({range_sql}, false) THEN '{OUT_OF_RANGE}' END")


def refused_columns(contract: Contract) -> Column:
    """The columns of a decoded record whose value the target refuses, in contract order (see :func:`sink_fault`)."""
    checks = []
    for f in contract.fields:
        c = _q(f.name)
        if f.is_string and f.max_length is not None:
            checks.append(f"CASE WHEN char_length({c}) > {f.max_length} THEN {_lit(f.name)} END")
        elif f.is_decimal:
            checks.append(f"CASE WHEN array_contains(_too_wide, {_lit(f.name)}) OR {c} IS NOT NULL "
                          f"AND try_cast({c} AS {f.spark_type}) IS NULL THEN {_lit(f.name)} END")
    return F.expr(f"array_compact(array({', '.join(checks) or 'CAST(NULL AS string)'}))")


def with_sink_fault(df: DataFrame, contract: Contract, column: str = "sink_reason") -> DataFrame:
    return df.selectExpr("*", f"{sink_fault(df, contract)} AS {_q(column)}")


def conform_to_sink(df: DataFrame, contract: Contract, keep_refused: bool = False) -> DataFrame:
    """Cast rows to the target table's types, rounding decimals half up to the column's scale.

    Rows the target would refuse (see :func:`sink_fault`) are dropped, or kept with a
    ``sink_reason`` column when ``keep_refused`` is set.  Times keep their microseconds.
    """
    judged = with_sink_fault(df, contract)
    if not keep_refused:
        judged = judged.where(F.col("sink_reason").isNull())
    exprs = {f.name: f"CAST({_q(f.name)} AS {f.spark_type})" for f in contract.fields
             if f.name in df.columns and f.is_decimal}
    cols = [c for c in judged.columns if c != "_too_wide" and (keep_refused or c != "sink_reason")]
    return _replace(judged.select(*cols), contract, exprs)


def contract_columns(df: DataFrame, contract: Contract) -> DataFrame:
    """Just the contract's columns, in contract order, cast to the contract's types."""
    return df.selectExpr(*[f"CAST({_q(f.name)} AS {f.spark_type}) AS {_q(f.name)}" for f in contract.fields])


def decimal_fits(value, spark_type: str) -> bool:
    precision, scale = decimal_bounds(spark_type)
    return abs(value) < 10 ** (precision - scale)
