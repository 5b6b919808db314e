"""Value comparisons and deterministic ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_value(a: Column, b: Column) -> Column:
    """Equal when both are NULL or both hold the same value; strings compare exactly."""
    return a.eqNullSafe(b)


def differing_columns(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names of the pairs whose values differ, in the given order; an empty array when none do."""
    flags = [F.when(~same_value(a, b), F.lit(name)) for name, a, b in pairs]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped id hashed from the parts, so a replayed record gets the same id again."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
