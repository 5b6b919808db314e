"""Merging rows into a keyed database table: they are staged in a table of their own, then one statement merges them.

The merge is a single statement of the database, so readers see all of it or nothing, and running it again
with the same rows changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from synclane.session import retried

_QUOTES = {"mysql": "`", "postgresql": '"'}


def merge_statement(table: str, staged: str, columns: Sequence[str], keys: Sequence[str], dialect: str) -> str:
    """SQL that inserts the staged rows' new keys and replaces every column of the keys the table holds.

    Rows are taken once each: a write that was repeated after a lost executor may have staged some twice.
    """
    if dialect not in _QUOTES:
        raise ValueError(f"no merge is known for {dialect!r}; known are {', '.join(_QUOTES)}")
    quoted = {c: f"{_QUOTES[dialect]}{c}{_QUOTES[dialect]}" for c in columns}
    names = ", ".join(quoted.values())
    # A table of keys only has nothing to replace; setting a key to itself leaves the row as it is.
    replaced = [quoted[c] for c in columns if c not in keys] or [quoted[keys[0]]]
    insert = f"INSERT INTO {table} ({names}) SELECT DISTINCT {names} FROM {staged}"
    if dialect == "mysql":
        return f"{insert} ON DUPLICATE KEY UPDATE {', '.join(f'{c} = VALUES({c})' for c in replaced)}"
    return (f"{insert} ON CONFLICT ({', '.join(quoted[k] for k in keys)}) "
            f"DO UPDATE SET {', '.join(f'{c} = EXCLUDED.{c}' for c in replaced)}")


@dataclass
class Database:
    """A database reached by JDBC.  ``properties`` are its connection's: ``user``, ``password`` and ``driver`` (the driver's
    class name)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def dialect(self) -> str:
        return self.url.split(":")[1]

    def write(self, rows: DataFrame, table: str) -> None:
        """Write ``rows`` to a new table, in parallel."""
        rows.write.jdbc(self.url, table, mode="error", properties=self.properties)

    def execute(self, spark: SparkSession, statement: str) -> None:
        jvm = spark.sparkContext._jvm
        login = jvm.java.util.Properties()
        for name, value in self.properties.items():
            login.setProperty(name, value)
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, login)
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()


def merge_into_jdbc(rows: DataFrame, database: Database, table: str, keys: Sequence[str] = ("item_id",),
                    attempts: int = 3, wait: float = 1) -> None:
    """Merge ``rows`` (one per key) into ``table``, whose primary key is ``keys``.

    A failed merge is tried again, up to ``attempts`` times in all, with a pause of ``wait`` seconds that doubles.  Each
    attempt stages the rows in a table of its own and drops it.
    """
    spark = rows.sparkSession

    def merge() -> None:
        staged = f"{table}_staged_{uuid.uuid4().hex[:12]}"
        statement = merge_statement(table, staged, rows.columns, keys, database.dialect)
        try:
            database.write(rows, staged)
            database.execute(spark, statement)
        finally:
            database.execute(spark, f"DROP TABLE IF EXISTS {staged}")
    retried(merge, attempts, wait)
