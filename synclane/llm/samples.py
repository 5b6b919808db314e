"""Labelled documents for training: which rows may teach, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a row without an id is in none (-1)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(-1)).cast("int")


def sample(docs: DataFrame, picked: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """``text`` of at most ``size`` documents of ``picked`` with its other columns: those whose ids have the
    smallest hashes.

    Only ids are sorted; ``size`` bounds the rows that are sent to all tasks.
    """
    chosen = picked.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]).orderBy(F.xxhash64(doc_id), doc_id).limit(size)
    return docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)
