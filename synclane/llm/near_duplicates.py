"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint has bit i set if bit i is set in over half of its shingles' hashes.  Two
fingerprints within ``2 * r`` bits of each other meet at some value within ``r`` bits of both, so every
fingerprint emits all values in its ball of radius ``r`` and fingerprints that share a value are
linked.  Only different fingerprints take part, which bounds the rows that meet at one value by the
size of a ball; thousands of exact copies are one fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.components import connected_components
from synclane.llm.tables import free_name, read_table, written

BITS = 64
HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a shingle is
    ``shingle_words`` of them joined by spaces, or all words if there are fewer.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - size] + 1)).tolist()
    stops = ends[size - 1:].tolist()
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], stops[part])],
                          dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text, shingle_words: int):
    """A column with the SimHash of ``text``; a NULL text has the fingerprint of an empty one."""
    @F.arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64(), size=len(texts))
    return simhashes(F.col(text).cast("binary"))


def _ball(radius: int) -> list[int]:
    """Every 64-bit pattern with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def ball_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits of each other.

    ``fingerprints`` has one column of different values.  At each shared value everything is linked to
    the smallest fingerprint there, so links grow with the input and not with its pairs.
    ``max_distance`` is even: then all that meet at a value are within that distance.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    name = fingerprints.columns[0]
    balls = fingerprints.select(F.col(name).alias("a"), F.explode(F.lit(_ball(max_distance // 2))).alias("mask"))
    met = balls.select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("value"))
    linked = met.select("a", F.min("a").over(Window.partitionBy("value")).alias("b"))
    return linked.where((F.col("a") != F.col("b")) &
                        (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def group_fingerprints(prints: DataFrame, max_distance: int, doc_id: str = "doc_id",
                       fingerprint: str = "fingerprint") -> DataFrame:
    """``fingerprint`` and ``component_id``: the smallest ``doc_id`` reachable over links, NULL if no
    reachable document has an id."""
    nodes = prints.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(doc_id).alias("first_id"))
    roots = connected_components(ball_links(nodes.select("fingerprint"), max_distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(named, "root").select("fingerprint", "component_id")


def near_duplicate_groups(docs: DataFrame, max_distance: int = 2, shingle_words: int = 3,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Repeated rows and repeated ids stay as they are; documents without words share fingerprint 0.
    """
    prints = written(docs.select(F.col(doc_id).alias("doc_id"),
                                 fingerprint(text, shingle_words).alias("fingerprint")), "fingerprints")
    groups = group_fingerprints(prints, max_distance)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, max_distance: int = 2, shingle_words: int = 3,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest id
    (of rows that share it or have none, one of them)."""
    row, print_name = free_name(docs, "row_no"), free_name(docs, "fingerprint")
    kept = written(docs.withColumns({row: F.monotonically_increasing_id(),
                                     print_name: fingerprint(text, shingle_words)}), "documents")
    prints = kept.select(F.col(row).alias("row"), F.col(doc_id).alias("doc_id"), F.col(print_name).alias("fingerprint"))
    first = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    roots = connected_components(ball_links(first.select("fingerprint"), max_distance))
    stay = (first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(F.min("first").alias("first"))
            .select(F.col("first.row").alias(row)))
    return kept.join(stay, row, "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, with 3-word shingles and 2 bits."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
