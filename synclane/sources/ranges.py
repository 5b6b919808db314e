"""Reading a database table through several readers side by side, each with a balanced range of keys.

The ranges are cut from the keys themselves, so string keys need no hand-written conditions.  Every condition compares
keys by code point, whatever the order the database gives the column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.contract import Contract
from synclane.sources.tables import scan_jdbc

#: Ranges are cut from this many keys for each of them; a smaller table's ranges are cut from all its keys.
KEYS_PER_RANGE = 1_000

#: By dialect: the key compared by code point, how a string literal starts, and whether a backslash in it is doubled.
_COMPARED = {
    "mysql": ("CAST(CONVERT(`{}` USING utf8mb4) AS BINARY)", "'", True),
    "postgresql": ('"{}" COLLATE "C"', "'", False),
    "sqlserver": ("[{}] COLLATE Latin1_General_100_BIN2", "N'", False),
    "spark": ("{}", "'", True),
}


@dataclass(frozen=True)
class KeyRange:
    """Keys from ``from_key`` up to but not including ``to_key``; None stands for an open end."""

    number: int
    from_key: str | None
    to_key: str | None

    def condition(self, key: str, dialect: str = "spark") -> str:
        """SQL that selects the range's rows; rows without a key are in the first range."""
        if dialect not in _COMPARED:
            raise ValueError(f"no key order is known for {dialect!r}; known are {', '.join(_COMPARED)}")
        column, start, doubled = _COMPARED[dialect]
        column = column.format(key)

        def literal(value: str) -> str:
            value = value.replace("\\", "\\\\") if doubled else value
            return start + value.replace("'", "''") + "'"
        if self.from_key is None:
            return "1 = 1" if self.to_key is None else f"({column} < {literal(self.to_key)} OR {key} IS NULL)"
        above = f"{column} >= {literal(self.from_key)}"
        return above if self.to_key is None else f"{above} AND {column} < {literal(self.to_key)}"


def key_ranges(keys: DataFrame, key: str, ranges: int = 16) -> list[KeyRange]:
    """Cut unique string keys into ``ranges`` ranges of about equal size, or one per key if there are fewer.

    The keys with the smallest hashes stand for all, ``KEYS_PER_RANGE`` for each range, so the driver holds no more than
    those and the same table always gives the same ranges.  A table without keys is one range.
    """
    if ranges < 1:
        raise ValueError("at least one range is needed")
    few = keys.where(F.col(key).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(ranges * KEYS_PER_RANGE)
    found = sorted(row[0] for row in few.collect())
    n = max(1, min(ranges, len(found)))
    cuts = [None, *(found[i * len(found) // n] for i in range(1, n)), None]
    return [KeyRange(i + 1, cuts[i], cuts[i + 1]) for i in range(n)]


def scan_ranges(read: Callable[[str], DataFrame], ranges: Sequence[KeyRange], key: str, dialect: str = "spark",
                number: str = "range_no") -> DataFrame:
    """The rows of all ranges with their range's number.  ``read`` is given each range's condition and queries the table."""
    parts = [read(r.condition(key, dialect)).withColumn(number, F.lit(r.number)) for r in ranges]
    return reduce(DataFrame.unionAll, parts)


def scan_jdbc_by_range(spark: SparkSession, url: str, table: str, contract: Contract, properties: dict[str, str] | None = None,
                       ranges: int = 16) -> DataFrame:
    """All contract columns of a database table, read by ``ranges`` queries side by side.

    The table's keys are read first, by one query for the key column alone.  SQL Server ignores blanks at the end of a
    key, so there keys must not hold characters below the blank.
    """
    key = contract.key[0]
    # A key is compared as stored, so the column is read without the contract's other columns.
    keys = spark.read.jdbc(url, table, properties=properties or {}).select(F.col(key).cast("string").alias(key))
    conditions = [r.condition(key, url.split(":")[1]) for r in key_ranges(keys, key, ranges)]
    return scan_jdbc(spark, url, table, contract, properties, conditions)
