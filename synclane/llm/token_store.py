"""Token ids in compressed shards that single documents can be read from.

A store is a folder with two Parquet tables, so Spark commits the files whole and any store it reaches
can hold them:

* ``dictionary``: one row, ``dictionary_id`` (SHA-256) and ``dictionary``, a Zstandard dictionary trained on
  serialised id arrays;
* ``shards``: rows of about ``shard_bytes``, in ascending document order (``part``, ``shard``).  ``data`` holds one
  Zstandard frame per document, each the little-endian unsigned 32-bit ids; ``offsets`` has each frame's first byte
  and the end, ``doc_ids`` the documents, ``lengths`` their ids, ``dictionary_id`` the dictionary they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.encoding import tokenizer_file, word_encoder
from synclane.llm.tables import read_table
from synclane.session import new_scratch

#: The dictionary is for short documents: it is trained on this many at most, those with the smallest hashes
#: among texts of at most DICTIONARY_CHARS characters.
DICTIONARY_SAMPLE = 2_000
DICTIONARY_CHARS = 8_000
DICTIONARY_BYTES = 64 << 10
SHARD_BYTES = 8 << 20


def _train_dictionary(texts: list[str | None], tokenizer: str) -> bytes:
    """A shared dictionary; empty if the texts are too few to train one."""
    import zstandard

    ids = word_encoder(tokenizer).encode(pa.array(texts, pa.string()))
    samples = [i.astype("<u4").tobytes() for i in ids if len(i)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every document, with ``end_id`` at its end, and write the store to ``path``.

    Documents are in ascending order of id, without one first; those that share an id are in the order of
    their texts' hashes.  A NULL text is empty.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    short = source.where(F.char_length("text") <= DICTIONARY_CHARS).select(F.xxhash64("doc_id", "text").alias("key"), "text")
    chosen = short.select("key").distinct().orderBy("key").limit(DICTIONARY_SAMPLE)
    sample = short.join(F.broadcast(chosen), "key").groupBy("key").agg(F.first("text").alias("text")).orderBy("key").select("text")
    dictionary = _train_dictionary([row[0] for row in sample.collect()], tokenizer)
    key = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(key, bytearray(dictionary))], "dictionary_id string, dictionary binary").write.parquet(f"{path}/dictionary")
    id_type = source.schema["doc_id"].dataType.simpleString()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        encoder, part, shard = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary))
        ids, lengths, frames, size, kind = [], [], [], 0, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "doc_ids": pa.array([ids], pa.list_(kind)), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "offsets": pa.array([np.cumsum([0, *map(len, frames)])], pa.list_(pa.int64())),
                "dictionary_id": pa.array([key]), "data": pa.array([b"".join(frames)], pa.binary())})

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for one, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids.append(one)
                lengths.append(len(found) + 1)
                frames.append(packer.compress(np.append(found, np.uint32(end_id)).astype("<u4").tobytes()))
                size += len(frames[-1])
                if size >= shard_bytes:
                    yield row()
                    ids, lengths, frames, size, shard = [], [], [], 0, shard + 1
        if ids:
            yield row()

    ordered = source.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(
        compress, f"part int, shard int, doc_ids array<{id_type}>, lengths array<bigint>, offsets array<bigint>, "
                  "dictionary_id string, data binary").write.parquet(f"{path}/shards")


def read_store(spark: SparkSession, path: str, only: list | None = None, ids: str = "ids") -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (as they are
    stored, or what the SQL expression ``ids`` makes of them).

    ``only`` names the documents wanted; then just their frames are decompressed.
    """
    key, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shards = spark.read.parquet(f"{path}/shards").where(F.col("dictionary_id") == key)
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per shard: what lies before it, first by part, then within the part.
    sizes = shards.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("base"))
    bases = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("within")).join(
        parts, "part").select("part", "shard", (F.col("base") + F.col("within")).alias("base"))
    wanted = None if only is None else set(only)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(dictionary)))
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, ids, lengths, offsets, data = (batch.column(i)[row] for i in range(6))
                ids, lengths, offsets = ids.as_py(), np.array(lengths.as_py(), np.int64), offsets.as_py()
                data = memoryview(data.as_buffer())
                kept = [i for i, one in enumerate(ids) if wanted is None or one in wanted]
                starts = np.cumsum(lengths) - lengths
                for i in range(0, len(kept), 500):
                    some = kept[i:i + 500]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part.as_py()] * len(some), pa.int32()),
                        "shard": pa.array([shard.as_py()] * len(some), pa.int32()),
                        "doc_id": pa.array([ids[k] for k in some], batch.schema.field("doc_ids").type.value_type),
                        "start": pa.array(starts[some]), "n_tokens": pa.array(lengths[some]),
                        "ids": pa.array([reader.decompress(data[offsets[k]:offsets[k + 1]]) for k in some], pa.binary())})

    if only is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.lit(only).cast(f"array<{id_type}>")) if only else F.lit(False))
    unpacked = shards.select("part", "shard", "doc_ids", "lengths", "offsets", "data").mapInArrow(
        unpack, f"part int, shard int, doc_id {id_type}, start long, n_tokens long, ids binary")
    return unpacked.withColumn("ids", F.expr(ids)).join(bases, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a new store and list what it holds: the place, length and CRC-32 of each one's ids."""
    path = new_scratch(spark, "token-store")
    write_store(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_store(spark, path, ids="crc32(ids)").withColumnRenamed("ids", "ids_crc32")
