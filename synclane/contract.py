"""Column contracts: the schema, wire names, length limits and defaults of a synced table.

A :class:`Contract` describes one keyed table the way both ends of a sync see it: the snake_case
column name used in tables, the camelCase name used in JSON records on the log, the Spark type,
the length limit the target table enforces, and the value the topic-to-table sync puts in place of
a NULL.  Every operator in this package takes a contract, so the item table is only one instance.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Default kinds: a constant text cast to the column type, a generated UUID-shaped id, or the
# batch time.  NULL means the column stays NULL.
CONSTANT = "constant"
GENERATED_ID = "generated_id"
CURRENT_TIME = "current_time"


@dataclass(frozen=True)
class Field:
    name: str
    ordinal: int
    wire_name: str
    spark_type: str
    max_length: int | None = None
    exact_length: bool = False
    default_value: str | None = None
    default_kind: str | None = None

    @property
    def data_type(self) -> T.DataType:
        return T._parse_datatype_string(self.spark_type)

    @property
    def is_string(self) -> bool:
        return self.spark_type == "string"

    @property
    def is_integral(self) -> bool:
        return self.spark_type in ("int", "bigint")

    @property
    def is_decimal(self) -> bool:
        return self.spark_type.startswith("decimal")

    @property
    def is_timestamp(self) -> bool:
        return self.spark_type == "timestamp_ntz"


@dataclass(frozen=True)
class Contract:
    fields: tuple[Field, ...]
    key: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.data_type, True) for f in self.fields])

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.spark_type}" for f in self.fields)

    @staticmethod
    def from_rules(rules: DataFrame, key: tuple[str, ...] = ("item_id",), max_columns: int = 4096) -> "Contract":
        """Build a contract from a rules table (one row per column).

        A rules table is schema metadata, so it is read to the driver; the size guard keeps a
        mistaken data table from being pulled in.
        """
        rows = rules.limit(max_columns + 1).collect()
        if len(rows) > max_columns:
            raise ValueError(f"a rules table describes at most {max_columns} columns")
        fields = []
        for r in sorted(rows, key=lambda r: r["ordinal"]):
            fields.append(Field(
                name=r["column_name"], ordinal=int(r["ordinal"]), wire_name=r["wire_name"],
                spark_type=r["spark_type"],
                max_length=None if r["max_length"] is None else int(r["max_length"]),
                exact_length=bool(r["exact_length"]), default_value=r["default_value"],
                default_kind=r["default_kind"]))
        return Contract(tuple(fields), key)


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


# The 88 columns of the retail item table, in table order:
# column | Spark type | length limit ("=1" means exactly one character) | default | default kind.
# "-" means none.  Constant defaults are text cast to the column type.
_ITEM_COLUMNS = """
item_id                 | string        | 64  | -              | generated_id
item_level              | int           | -   | 0              | constant
item_number_type        | string        | 32  | UNKNOWN        | constant
prefix                  | int           | -   | 0              | constant
allocator_system        | string        | 64  | DEFAULT        | constant
business_unit_id        | int           | -   | 0              | constant
catch_weight_ind        | string        | 1   | N              | constant
class_id                | int           | -   | 0              | constant
colour_dsc              | string        | 128 | -              | -
colour_group_id         | string        | 32  | None           | constant
colour_id               | string        | 32  | UNKNOWN        | constant
colour_range_id         | int           | -   | 0              | constant
company_id              | int           | -   | 0              | constant
count_on_us_id          | string        | 32  | -              | -
create_dte              | timestamp_ntz | -   | -              | current_time
dept_id                 | int           | -   | 0              | constant
discipline              | string        | 32  | -              | -
domain_id               | int           | -   | 0              | constant
flavour_dsc             | string        | 128 | -              | -
flavour_group_id        | string        | 32  | -              | -
flavour_id              | string        | 32  | -              | -
flavour_range_id        | int           | -   | 0              | constant
forecast_ind            | string        | 1   | N              | constant
free_range_id           | string        | 32  | -              | -
from_temp               | int           | -   | 0              | constant
group_id                | int           | -   | 0              | constant
high_max_temp           | int           | -   | 0              | constant
high_min_temp           | int           | -   | 0              | constant
item_grandparent        | string        | 64  | -              | -
item_parent             | string        | 64  | -              | -
kidz_id                 | string        | 32  | -              | -
orderable_ind           | string        | 1   | N              | constant
pack_ind                | string        | 1   | N              | constant
pack_member             | string        | 32  | -              | -
pack_qty                | decimal(18,4) | -   | -              | -
phase_id                | int           | -   | 1              | constant
price_mark_ind          | string        | 1   | N              | constant
primary_ref_item_ind    | string        | 1   | N              | constant
primary_size_dsc        | string        | 64  | -              | -
primary_size_group_id   | string        | 32  | -              | -
primary_size_id         | string        | 32  | -              | -
primary_size_range_id   | int           | -   | 0              | constant
product_group_scaling   | string        | 32  | -              | -
product_id              | string        | 64  | -              | -
reference_item_ind      | string        | 1   | N              | constant
scent_dsc               | string        | 64  | -              | -
scent_group_id          | string        | 32  | -              | -
scent_id                | string        | 32  | -              | -
scent_range_id          | int           | -   | 0              | constant
season_id               | int           | -   | 0              | constant
secondary_size_dsc      | string        | 64  | -              | -
secondary_size_group_id | string        | 32  | -              | -
secondary_size_id       | string        | 32  | -              | -
secondary_size_range_id | int           | -   | 0              | constant
sellable_ind            | string        | 1   | N              | constant
short_dsc               | string        | 128 | N/A            | constant
simple_pack_ind         | string        | 1   | N              | constant
size_profile_ind        | string        | 1   | N              | constant
standard_uom            | string        | 16  | EA             | constant
status                  | string        | 16  | A              | constant
sub_group_id            | int           | -   | 0              | constant
subclass_id             | int           | -   | 0              | constant
supplier_no             | int           | -   | 0              | constant
to_temp                 | int           | -   | 0              | constant
tran_ind                | string        | 1   | N              | constant
tran_level              | int           | -   | 0              | constant
std_colour              | string        | 32  | UNKNOWN        | constant
std_size                | string        | 32  | UNKNOWN        | constant
std_static_mass         | decimal(18,4) | -   | 0              | constant
std_style               | string        | 64  | -              | generated_id
std_style_colour        | string        | 64  | UNKNOWN        | constant
variable_weight_ind     | string        | =1  | N              | constant
loose_prod_ind          | string        | =1  | N              | constant
item_scale_ind          | string        | =1  | N              | constant
legacy_sku_no           | string        | 32  | N/A            | constant
legacy_random_mass_ind  | string        | =1  | N              | constant
legacy_vat_ind          | string        | =1  | N              | constant
action_ind              | string        | =1  | N              | constant
extract_seq_no          | bigint        | -   | 0              | constant
vat_cde                 | string        | 8   | S              | constant
vat_rate                | decimal(6,4)  | -   | 0              | constant
source_system           | string        | 32  | UNKNOWN        | constant
vpn_no                  | string        | 32  | N/A            | constant
ext_ref_no              | string        | 64  | N/A            | constant
item_long_desc          | string        | 255 | No Description | constant
segregation_ind         | string        | 1   | N              | constant
prod_class              | string        | 32  | N/A            | constant
last_update_dte         | timestamp_ntz | -   | -              | current_time
"""


def _parse_item_columns(text: str) -> tuple[Field, ...]:
    fields = []
    for i, line in enumerate(l for l in text.strip().splitlines() if l.strip()):
        name, spark_type, limit, default, kind = (p.strip() for p in line.split("|"))
        exact = limit == "=1"
        fields.append(Field(
            name=name, ordinal=i + 1, wire_name=camel_case(name), spark_type=spark_type,
            max_length=1 if exact else (None if limit == "-" else int(limit)), exact_length=exact,
            default_value=None if default == "-" else default,
            default_kind=None if kind == "-" else kind))
    return tuple(fields)


ITEM_CONTRACT = Contract(_parse_item_columns(_ITEM_COLUMNS), ("item_id",))

# Spark type of every column of the log envelope (the Kafka source's columns).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]

_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def decimal_bounds(spark_type: str) -> tuple[int, int]:
    m = _DECIMAL.fullmatch(spark_type)
    if not m:
        raise ValueError(spark_type)
    return int(m.group(1)), int(m.group(2))
