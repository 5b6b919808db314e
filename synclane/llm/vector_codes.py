"""Vectors compressed to one byte a part, with codebooks learned from the vectors themselves.

Components become integers, each vector is cut into equal consecutive parts, and every part is replaced by the
number of the nearest entry in the codebook of its position.  The nearest entry is found exactly by an equal-average
search: for parts of ``d`` components, two whose sums differ by ``g`` are at least ``g * g / d`` apart (squared), so
entries are tried outward from a part's own sum until that bound exceeds the best distance found.

All arithmetic is on whole numbers, so results do not depend on how Spark cuts the table up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.llm.tables import read_table, written

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
_ROWS_AT_ONCE, _ENTRIES_AT_ONCE = 512, 16
#: Whole numbers up to this size are exact as floating-point numbers, whose matrix products are much faster.
_EXACT = 2 ** 53


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the index of its nearest row of ``entries`` (the lowest of equally near ones) and
    their squared distance.  Both are whole numbers."""
    width = vectors.shape[1]
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * width * (largest + 1) ** 2 < _EXACT else np.int64
    sums = entries.sum(axis=1)
    by_sum = np.argsort(sums, kind="stable")
    sums, ordered = sums[by_sum], entries[by_sum].astype(kind)
    squares = (ordered * ordered).sum(axis=1)
    own = vectors.sum(axis=1)
    rows = np.argsort(own, kind="stable")
    index, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for a in range(0, len(rows), _ROWS_AT_ONCE):  # rows of similar sums search together
        some = rows[a:a + _ROWS_AT_ONCE]
        part, total = vectors[some].astype(kind), own[some]
        square = (part * part).sum(axis=1)
        best, found = np.full(len(some), np.iinfo(np.int64).max), np.zeros(len(some), np.int64)

        def try_entries(low: int, high: int) -> None:
            apart = (square[:, None] - 2 * (part @ ordered[low:high].T) + squares[low:high]).astype(np.int64)
            least = apart.min(axis=1)
            first = np.where(apart == least[:, None], by_sum[low:high], len(entries)).min(axis=1)
            better = (least < best) | ((least == best) & (first < found))
            best[better], found[better] = least[better], first[better]

        low = min(int(np.searchsorted(sums, total[0])), len(sums) - 1)
        high = max(int(np.searchsorted(sums, total[-1], side="right")), low + 1)
        try_entries(low, high)
        # A gap is beyond reach if gap * gap / width > best; whole numbers: gap > the root of width * best.
        while low > 0 and np.any((total - sums[low - 1]).astype(float) ** 2 <= width * best.astype(float) * (1 + 1e-9)):
            low, end = max(0, low - _ENTRIES_AT_ONCE), low
            try_entries(low, end)
        while high < len(sums) and np.any((sums[high] - total).astype(float) ** 2 <= width * best.astype(float) * (1 + 1e-9)):
            begin, high = high, min(len(sums), high + _ENTRIES_AT_ONCE)
            try_entries(begin, high)
        index[some], distance[some] = found, best
    return index, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """``vec_id``, ``vector`` as whole numbers and the columns ``keep``; and the length of all vectors.

    Each component x is floor(1024 * x).  Left out are vectors that are NULL or hold a NULL, a NaN or an infinity, and
    those of another length than the usual one: that of the smallest ``vec_id`` whose vector can be cut into ``parts``.
    Components too large for exact distances count as the largest that is not (2 ** 18 for parts of 16).
    """
    x = F.col("vector")
    fine = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), *keep).where(
        (F.size(x) > 0) & (F.size(x) % parts == 0) &
        F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))  # NaN is above infinity in Spark
    first = fine.select(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size(x).alias("n"))).alias("first")).first()[0]
    width = first["n"] if first else parts
    limit = isqrt(2 ** 60 // (width // parts)) // 2
    whole = F.transform(x, lambda c: F.greatest(F.least(F.floor(c * SCALE), F.lit(limit)), F.lit(-limit)).cast("int"))
    return fine.where(F.size(x) == width).withColumn("vector", whole), width


def learn_codebooks(whole: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for a table of ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids (of repeated ids, one vector; NULL is the
    last id).  Each round assigns all parts and moves every used entry to the floor of its parts' mean.  Every task
    sends one row for each entry it used.
    """
    size = width // parts
    first = (whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))
             .orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect())
    if not first:
        return np.zeros((parts, 0, size), np.int64)
    books = np.array([r["vector"] for r in first], np.int64).reshape(-1, parts, size).transpose(1, 0, 2).copy()

    def totals(books: np.ndarray):
        def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                vectors = _matrix(batch.column(0), width)
                for p in range(parts):
                    part = vectors[:, p * size:(p + 1) * size]
                    index, _ = nearest(part, books[p])
                    np.add.at(count[p], index, 1)
                    np.add.at(total[p], index, part)
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part.astype(np.int32)), "entry": pa.array(entry.astype(np.int32)), "n": pa.array(count[part, entry]),
                **{f"c{i}": pa.array(total[part, entry, i]) for i in range(size)}})
        return sum_up

    columns = ["n", *(f"c{i}" for i in range(size))]
    for _ in range(rounds):
        used = whole.select("vector").mapInArrow(totals(books), "part int, entry int, " + ", ".join(f"{c} long" for c in columns))
        for part, entry, n, *total in used.groupBy("part", "entry").agg(*(F.sum(c) for c in columns)).collect():
            books[part, entry] = [t // n for t in total]
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """A table of ``whole_vectors`` with ``code`` (binary, a byte a part) and ``error`` (squared distance) for ``vector``."""
    parts, _, size = books.shape

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def codes(column: pa.Array) -> pa.Array:
        vectors = _matrix(column, parts * size)
        found = [nearest(vectors[:, p * size:(p + 1) * size], books[p]) for p in range(parts)]
        code = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in code], pa.binary()),
                                           pa.array(sum(error for _, error in found), pa.int64())], ["code", "error"])

    return whole.withColumn("vector", codes("vector")).select(
        *(c for c in whole.columns if c != "vector"), F.col("vector.code").alias("code"), F.col("vector.error").alias("error"))


def decode(codes: DataFrame, books: np.ndarray, code: str = "code") -> DataFrame:
    """``codes`` with ``vector``: the entries that ``code`` names, in the scale of the first vectors."""
    @F.arrow_udf("array<double>")
    def vectors(column: pa.Array) -> pa.Array:
        index = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, len(books))
        found = np.concatenate([books[p][index[:, p]] for p in range(len(books))], axis=1) / SCALE
        return pa.array([*found], pa.list_(pa.float64()))
    return codes.withColumn("vector", vectors(code))


def codebooks_hash(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and the hash of the codebooks."""
    whole, width = whole_vectors(read_table(spark, base_dir, "embeddings"), keep=("label",))
    whole = written(whole, "vectors")
    books = learn_codebooks(whole, width)
    coded = written(encode(whole, books), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_hash(books)).alias("codebooks_sha256"))
