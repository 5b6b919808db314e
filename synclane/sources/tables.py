"""Reading keyed tables: Parquet files or a JDBC database, always in the contract's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synclane.contract import Contract
from synclane.operators.clean import contract_columns


def scan_table(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """All contract columns of a Parquet table, in contract order and types.

    Missing columns are an error; extra columns are not read.
    """
    df = spark.read.parquet(path)
    missing = [c for c in contract.names if c not in df.columns]
    if missing:
        raise ValueError(f"table at {path} lacks columns {missing}")
    return contract_columns(df, contract)


def scan_jdbc(spark: SparkSession, url: str, table: str, contract: Contract,
              properties: dict[str, str] | None = None, predicates: list[str] | None = None) -> DataFrame:
    """All contract columns of a database table.

    ``predicates`` splits the read into one task per condition (for example ranges of a string
    key); without them the table is read by one task.  Times are read zone-less.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return contract_columns(df, contract)
