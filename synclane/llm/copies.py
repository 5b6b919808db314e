"""Rows whose texts copy another one's exactly or nearly, found by DataFrame code alone.

The hashes of a text's runs of three words are dealt into buckets, and the smallest of each bucket is kept.  The share of
buckets in which two texts agree estimates the share of runs they have in common.  Texts that agree in all buckets of a band
are compared, and linked if they agree in most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.llm.components import connected_components
from synclane.llm.tables import written

BUCKETS, BANDS = 16, 4
LEAST_AGREEMENT = 0.7


def repeated_rows(docs: DataFrame) -> DataFrame:
    """``row`` of all but one text of each group of copies; ``docs`` has ``row`` and ``text``."""
    texts = docs.where("text IS NOT NULL").select("row", "text", F.xxhash64("text").alias("digest"))
    # The array around the words lets them be computed once.
    runs = F.flatten(F.transform(F.array(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), lambda w: F.transform(
        w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))))
    hashes = texts.select("digest", F.explode(runs).alias("hash"))
    least = written(hashes.groupBy("digest", F.pmod("hash", F.lit(BUCKETS)).cast("int").alias("bucket")).agg(F.min("hash").alias("least")), "least-hashes")
    keys = least.groupBy("digest", (F.col("bucket") % BANDS).alias("band")).agg(F.bit_xor(F.xxhash64("bucket", "least")).alias("key"))
    first = keys.groupBy("band", "key").agg(F.min("digest").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = keys.join(first, ["band", "key"]).where("digest != b").select(F.col("digest").alias("a"), "b").distinct()
    sides = [least.select(F.col("digest").alias(side), "bucket", F.col("least").alias(f"least_{side}")) for side in ("a", "b")]
    agreed = met.join(sides[0], "a").join(sides[1], ["b", "bucket"], "left").groupBy("a", "b").agg(
        F.avg(F.coalesce(F.col("least_a") == F.col("least_b"), F.lit(False)).cast("int")).alias("agreement"))
    roots = connected_components(agreed.where(F.col("agreement") >= LEAST_AGREEMENT).select("a", "b"))
    rooted = texts.select("row", "digest").join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "row", F.coalesce("root", "digest").alias("root"))
    kept = rooted.groupBy("root").agg(F.min("row").alias("kept"))
    return written(rooted.join(kept, "root").where("row != kept").select("row"), "repeated-rows")
