"""Encode table rows as JSON records and decode log records back into typed columns.

Decoding follows the rules a lenient JSON object reader applies to one record at a time:

* a NULL, empty or blank value is ``no_value``;
* anything that is not exactly one JSON object (``null``, ``42``, ``[]``, arrays, truncated text,
  text after the object, unquoted values) is ``not_an_object``;
* a field whose value cannot become the column's type spoils the whole record: ``bad_field``.

Single quotes, unquoted field names, unknown fields, repeated fields (the last wins) and fields
named in another case (ignored) are accepted.  Integers may arrive as ``"7"`` or ``7.0``; strings
may arrive as numbers or booleans (their text is kept); decimals may arrive as strings and keep
every digit until :func:`synclane.operators.clean.conform_to_sink` rounds them.  Times are
``yyyy-MM-ddTHH:mm[:ss[.fffffffff]]`` and are kept to the microsecond.

A record is first parsed straight into its columns' types, which settles records whose fields all have their own JSON type.  Any
other record is parsed into texts, so that no field can fail inside the parser, and each field's type is then checked with
expressions.  Only records whose texts leave a field's JSON type open are parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synclane.contract import Contract, Field
from synclane.functions.time import ISO_LOCAL_PATTERN, iso_local_text
from synclane.session import tune_for_wide_plans

NO_VALUE = "no_value"
NOT_AN_OBJECT = "not_an_object"
BAD_FIELD = "bad_field"
DECODE_REASONS = (NO_VALUE, NOT_AN_OBJECT, BAD_FIELD)

# Decimals are decoded at this width so that rounding to the sink's scale happens exactly once.
WIDE_DECIMAL = "decimal(38,18)"

NUMBER_PATTERN = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"

# A record is read as the first of two array elements.  Without the second one the text closed the array itself.
_ALL, _END = "_all", "_end"

# Everything up to the next bare number (strings and names are passed over whole), and the number.
_NEXT_NUMBER = (r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[A-Za-z_$]\w*+|[^"'\w-]++)*+)"""
                r"(-?\d[\d.eE+-]*+)")

# Of texts on lines of their own: one that starts like an object, an array or a number with a fraction or exponent, or that
# stands for a number without end.
_UNCLEAR = r"""(?m)^(?:[{\[]|-?\d+[.eE]|"-?(?:Infinity|NaN)")"""

_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "mode": "PERMISSIVE",
}


# ---------------------------------------------------------------------------------------------
# Encoding


def _wire_value(f: Field, c: Column) -> Column:
    if f.is_timestamp:
        return iso_local_text(c)
    return c


def encode_records(df: DataFrame, contract: Contract, keep_nulls: bool,
                   value_col: str = "value") -> DataFrame:
    """Add a JSON record column holding the contract's columns under their wire names.

    ``keep_nulls`` writes every field with ``null`` for missing values; otherwise NULL columns are
    left out.  Strings are JSON strings, integers and decimals JSON numbers, and times ISO local
    text with a fraction only when it is non-zero.
    """
    record = F.struct(*[_wire_value(f, F.col(f.name)).alias(f.wire_name) for f in contract.fields])
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return df.withColumn(value_col, F.to_json(record, options))


# ---------------------------------------------------------------------------------------------
# Decoding


def _record_schema(contract: Contract) -> str:
    """Decimals are read as variants, which keep every digit, and all other fields as text."""
    fields = [f"{_q(f.wire_name)} {'variant' if f.is_decimal else 'string'}" for f in contract.fields]
    return f"array<struct<{', '.join([*fields, f'{_END} boolean'])}>>"


def _plain_schema(contract: Contract) -> str:
    """As :func:`_record_schema`, with integers read as such; a field of another type marks the whole record as corrupt."""
    kinds = [f"{_q(f.wire_name)} {'variant' if f.is_decimal else f.spark_type if f.is_integral else 'string'}" for f in contract.fields]
    return f"{_ALL} array<struct<{', '.join([*kinds, f'{_END} boolean'])}>>, _corrupt_record string"


def _from_json_sql(text: str, schema: str) -> str:
    options = ", ".join(f"'{k}', '{v}'" for k, v in _JSON_READ_OPTIONS.items())
    return f"from_json({text}, {_lit(schema)}, map({options}))"


def _let(name: str, value: str, body: str) -> str:
    """SQL of ``body``, in which ``name`` stands for ``value``, which is computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _staged_sql(contract: Contract) -> tuple[str, str, str]:
    """SQL for ``_unclear``, ``_typed`` and ``_texts``.

    As text, an object or array looks like a string that holds one, and a number with a fraction or exponent has lost its
    own form (``12.50`` becomes 12.5).  A record with a text that may be either is unclear and is read twice more: with every
    such field as a variant, which tells its type, and with its numbers in quotes, which keeps them as written.
    """
    fields = [f for f in contract.fields if f.is_string or f.is_integral]
    if not fields:
        return "false", "NULL", "NULL"
    typed = _from_json_sql("_text", ", ".join(f"{_q(f.wire_name)} variant" for f in fields))
    quoted = _from_json_sql(f"regexp_replace(_text, {_lit(_NEXT_NUMBER)}, '$1\"$2\"')",
                            ", ".join(f"{_q(f.wire_name)} string" for f in fields if f.is_string) or "_ string")
    return _unclear_sql(fields), f"CASE WHEN _unclear THEN {typed} END", f"CASE WHEN _unclear THEN {quoted} END"


def _unclear_sql(fields: list[Field]) -> str:
    return f"concat_ws('\n', {', '.join(f'_r.{_q(f.wire_name)}' for f in fields)}) RLIKE {_lit(_UNCLEAR)}" if fields else "false"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _field_sql(f: Field) -> tuple[str, str, str | None]:
    """SQL for one field of the staged record ``_r``: whether it is there, its typed value (NULL if it cannot be this type)
    and, for decimals, the 'number too wide for any decimal column' condition."""
    text, variant = f"_r.{_q(f.wire_name)}", f"_typed.{_q(f.wire_name)}"
    there, kind = f"{text} IS NOT NULL", f"schema_of_variant({variant})"
    if f.is_string:
        value = (f"CASE WHEN NOT _unclear THEN {text} WHEN coalesce({kind}, 'OBJECT') RLIKE '^(OBJECT|ARRAY)' THEN NULL "
                 f"WHEN {kind} RLIKE '^(DOUBLE|DECIMAL)' THEN _texts.{_q(f.wire_name)} "
                 f"ELSE try_variant_get({variant}, '$', 'string') END")
        if f.exact_length:
            plain = f"CASE WHEN _unclear THEN try_variant_get({variant}, '$', 'string') ELSE {text} END"
            value = f"CASE WHEN char_length({plain}) = 1 THEN {value} END"
        return there, value, None
    if f.is_integral:
        number = (f"CASE WHEN NOT _unclear THEN try_cast({text} AS {WIDE_DECIMAL}) "
                  f"WHEN {kind} RLIKE '^(BIGINT|DOUBLE|DECIMAL|STRING)' THEN try_variant_get({variant}, '$', '{WIDE_DECIMAL}') END")
        whole = f"try_cast(get(filter(array({number}), x -> x = floor(x)), 0) AS {f.spark_type})"
        return there, f"CASE WHEN {text} RLIKE '^-?[0-9]{{1,9}}$' THEN CAST({text} AS {f.spark_type}) WHEN {there} THEN {whole} END", None
    if f.is_decimal:
        there = f"({there} AND NOT is_variant_null({text}))"
        kind = f"schema_of_variant({text})"
        value = f"CASE WHEN {kind} RLIKE '^(BIGINT|DOUBLE|DECIMAL|STRING)' THEN try_variant_get({text}, '$', '{WIDE_DECIMAL}') END"
        wide = (f"{there} AND _v.{_q(f.name)} IS NULL AND ({kind} RLIKE '^(BIGINT|DOUBLE|DECIMAL)' OR ({kind} = 'STRING' "
                f"AND try_variant_get({text}, '$', 'string') RLIKE {_lit(NUMBER_PATTERN)}))")
        return there, value, wide
    if f.is_timestamp:
        return there, f"CASE WHEN {text} RLIKE {_lit(ISO_LOCAL_PATTERN)} THEN try_cast({text} AS timestamp_ntz) END", None
    raise TypeError(f"unsupported column type {f.spark_type} for {f.name}")


def decode_records(envelope: DataFrame, contract: Contract, keep: list[str] | None = None) -> DataFrame:
    """Decode the ``value`` of each log record into the contract's typed columns.

    Returns the columns named in ``keep`` (default: the envelope's position and key columns, plus
    ``key_text``), the contract's columns, ``reject_reason`` (NULL when the record is accepted),
    ``reject_fields`` (the columns that spoiled a ``bad_field`` record) and ``_too_wide`` (columns
    holding a number no decimal column can store, refused later by the sink's limits).
    Decimal columns keep every decoded digit as ``decimal(38,18)``.
    """
    tune_for_wide_plans(envelope.sparkSession)
    if keep is None:
        keep = [c for c in ("topic", "partition", "offset", "timestamp", "key") if c in envelope.columns]
    kept = [_q(c) for c in keep]
    parsed = _from_json_sql(f"""concat('{{"{_ALL}":[', _text, ',{{"{_END}":true}}]}}')""", _plain_schema(contract))
    # Parsing inside a generator keeps a single parse even when later filters are pushed down.
    staged = envelope.select(*[F.col(c) for c in keep], F.col("value").cast("string").alias("_text")).selectExpr(
        *kept, "_text", f"explode(array({parsed})) AS _parsed")
    checked = [f for f in contract.fields if f.is_decimal or f.is_timestamp]
    staged = staged.selectExpr(
        *kept, "_text", f"get(_parsed.{_ALL}, 0) AS _r",
        # Without a closing bracket of its own the text cannot have ended the array it was put into.
        f"(_parsed._corrupt_record IS NULL AND NOT contains(_text, ']') AND size(_parsed.{_ALL}) = 2 "
        f"AND get(_parsed.{_ALL}, 1).{_END}) AS _whole")
    staged = staged.selectExpr("*", *[f"{_field_sql(f)[1]} AS {_q('_' + f.name)}" for f in checked])
    # A plain record stays the structure it was parsed into, and later steps only take out the fields they need.
    plain = (f"struct(_r AS _fields, {''.join(f'{_q('_' + f.name)} AS {_q(f.name)}, ' for f in checked)}"
             f"CAST(NULL AS string) AS reject_reason, CAST(NULL AS array<string>) AS reject_fields, CAST(array() AS array<string>) AS _too_wide)")
    # The generator also keeps filters on decoded columns from being copied into the decoding (see fence).
    rows = staged.selectExpr(
        *kept, f"explode(array(CASE WHEN {_plain_sql(contract)} THEN {plain} ELSE {_checked_sql(contract)} END)) AS _decoded")
    return rows.selectExpr(
        *kept, *(["CAST(key AS string) AS key_text"] if "key" in keep else []),
        *[f"_decoded.{_q(f.name) if f in checked else f'_fields.{_q(f.wire_name)}'} AS {_q(f.name)}" for f in contract.fields],
        "_decoded.reject_reason", "_decoded.reject_fields", "_decoded._too_wide")


def _plain_sql(contract: Contract) -> str:
    """SQL telling that every field of the staged record ``_r`` was read as its column's type, so that nothing is left to check."""
    tests = ["_whole", "_r IS NOT NULL"]
    for f in contract.fields:
        there = f"_r.{_q(f.wire_name)}"
        if f.is_decimal:
            tests.append(f"({there} IS NULL OR is_variant_null({there}) OR {_q('_' + f.name)} IS NOT NULL)")
        elif f.is_timestamp:
            tests.append(f"({there} IS NULL OR {_q('_' + f.name)} IS NOT NULL)")
        elif f.is_string and f.exact_length:
            tests.append(f"coalesce(char_length({there}) = 1, true)")
    return f"coalesce({' AND '.join(tests)} AND NOT {_unclear_sql([f for f in contract.fields if f.is_string])}, false)"


def _checked_sql(contract: Contract) -> str:
    """SQL of the decoded columns of the record ``_text``, whatever it holds, with each field checked by itself."""
    values, faults, wides = [], [], []
    for f in contract.fields:
        there, value, wide = _field_sql(f)
        values.append(f"{value} AS {_q(f.name)}")
        fault = f"{there} AND _v.{_q(f.name)} IS NULL"
        if wide:
            fault += f" AND NOT ({wide})"
            wides.append(f"CASE WHEN {wide} THEN '{f.name}' END")
        faults.append(f"CASE WHEN {fault} THEN '{f.name}' END")
    fields, checked = [], []
    for f in contract.fields:
        accepted = f"CASE WHEN _reason IS NULL THEN _v.{_q(f.name)} END"
        if f.is_decimal or f.is_timestamp:
            fields.append(f"CAST(NULL AS {'variant' if f.is_decimal else 'string'}) AS {_q(f.wire_name)}")
            checked.append(f"{accepted} AS {_q(f.name)}, ")
        else:
            fields.append(f"{accepted} AS {_q(f.wire_name)}")
    row = (f"struct(struct({', '.join(fields)}, CAST(NULL AS boolean) AS {_END}) AS _fields, {''.join(checked)}"
           f"_reason AS reject_reason, CASE WHEN _reason = '{BAD_FIELD}' THEN _bad END AS reject_fields, "
           f"CASE WHEN _reason IS NULL THEN array_compact(array({', '.join(wides) or 'CAST(NULL AS string)'})) END AS _too_wide)")
    reason = (f"CASE WHEN _text IS NULL OR _text RLIKE {_lit(r'^\s*$')} THEN '{NO_VALUE}' "
              f"WHEN _r IS NULL OR size(_records) <> 2 OR get(_records, 1).{_END} IS NULL THEN '{NOT_AN_OBJECT}' "
              f"WHEN size(_bad) > 0 THEN '{BAD_FIELD}' END")
    unclear, by_type, as_written = _staged_sql(contract)
    parsed = _from_json_sql(f"""concat('[', _text, ',{{"{_END}":true}}]')""", _record_schema(contract))
    sql = row
    for name, value in (("_reason", reason), ("_bad", f"array_compact(array({', '.join(faults)}))"), ("_v", f"struct({', '.join(values)})"),
                        ("_texts", as_written), ("_typed", by_type), ("_unclear", unclear), ("_r", "get(_records, 0)"), ("_records", parsed)):
        sql = _let(name, value, sql)
    return sql


def object_fields(value: Column | str) -> Column:
    """The different field names of a JSON record's outermost object, as they read once quotes and escapes are undone."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.array_distinct(F.map_keys(F.from_json(text, "map<string, string>", _JSON_READ_OPTIONS)))


def fence(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row generator, which filters above cannot be pushed through.

    Without it, a filter on a decoded column is substituted into every expression it depends on,
    and the wide decode is copied into the filter once per reference.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_row")).select("_row.*")


def accepted_only(decoded: DataFrame) -> DataFrame:
    """Records the decoder accepted."""
    return decoded.where(F.col("reject_reason").isNull())


def strict_text_field(value: Column | str, name: str) -> Column:
    """A JSON object's field if it is a string; NULL unless the value is exactly one object without any leniency."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    schema = T.ArrayType(T.StructType([T.StructField(name, T.VariantType()), T.StructField(_END, T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), schema,
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def field(records: Column) -> Column:
        found = F.get(records, F.lit(0))[name]
        whole = (F.size(records) == 2) & F.get(records, F.lit(1))[_END]
        return F.when(whole & (F.schema_of_variant(found) == "STRING"), F.try_variant_get(found, "$", "string"))

    return F.get(F.transform(F.array(parsed), field), F.lit(0))  # the array around the records has them parsed once
