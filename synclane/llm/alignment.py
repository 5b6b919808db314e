"""Which tokens of one tokenizer stand where tokens of another do.

Both tokenizers cut the same bytes, so their tokens are two rows of intervals.  Sorted together by start, a new group
begins wherever a token starts at or after the end of all before it: there both tokenizers cut.  Every token of the one
is linked to every token of the other in its group, and how many documents link two ids tells which id of the one
vocabulary answers best to an id of the other.

As neither tokenizer joins text across a single space, words are aligned once for many texts.  Texts with white space
before a space, or a space at either end, are aligned whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.encoding import SPACE_RUN, WordEncoder, tokenizer_file
from synclane.llm.tables import read_table, written

_WHOLE = f"^ | $|{SPACE_RUN}"
_BYTES_AT_ONCE = 2 << 20
SCHEMA = ("row long, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<a: int, b: int, n: bigint>>")


def byte_level(token: str) -> bytes:
    """The bytes of an entry of a byte-level vocabulary, in which printable Latin-1 characters stand for themselves and
    the other bytes, in order, for the characters from U+0100 on."""
    return bytes(map(_byte_characters().__getitem__, token))


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentencepiece piece: a space for U+2581, a byte for <0xHH>."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token's group, for two rows of tokens that cover the same bytes, from the tokens' ends."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])[:len(ends)] if len(ends) else ends
    order = np.lexsort((np.arange(len(ends)), starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[order][1:] >= reach[:-1]])[:len(ends)]
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(new) - 1
    return group[:len(a_ends)], group[len(a_ends):]


def _joined(strings: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    """``strings`` joined in runs of ``sizes``."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings.cast(pa.large_string())), pa.scalar(separator, pa.large_string()))


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for each run in turn."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Aligner:
    """Aligns the tokens of a byte-level tokenizer file (A) and a sentencepiece model (B)."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.a = WordEncoder(a_path).tokenizer
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        entries = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for token, i in entries.items():
            self.a_bytes[i] = byte_level(token) if all(c in _byte_characters() for c in token) else token.encode()
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.sizes = [np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes)]

    def _encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
        """For A and B all ids and how many each text has; and which texts have the same bytes in both.  Others have no ids."""
        ids: list[list] = [[], []]
        for i in range(0, len(texts), 1_000):
            some = texts[i:i + 1_000]
            ids[0] += [array("i", e.ids) for e in self.a.encode_batch_fast([f" {t}" for t in some], add_special_tokens=False)]
            ids[1] += [array("i", e) for e in self.b.encode(some, num_threads=1)]
        same = np.ones(len(texts), bool)
        for k, text in enumerate(texts):
            real = f" {text}".encode()
            if (b"".join([self.a_bytes[i] for i in ids[0][k]]) != real or b"".join([self.b_bytes[i] for i in ids[1][k]]) != real):
                same[k], ids[0][k], ids[1][k] = False, array("i"), array("i")
        a, b = ((np.frombuffer(b"".join(x), np.int32), np.fromiter(map(len, x), np.int64, len(x))) for x in ids)
        return a, b, same

    def units(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """The alignment of each text with a space in front: ``same`` (aligned at all), ``n_a``, ``n_b``, ``n_groups``,
        ``groups`` (as text), ``n_pairs``; and for all pairs in turn ``a``, ``b`` and ``n`` (links)."""
        (a, n_a), (b, n_b), same = self._encode(texts)
        in_a, in_b = coalesce(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        total = int(in_a[-1]) + 1 if len(in_a) else 0
        of_group = np.zeros(total, np.int64)
        of_group[in_a] = np.repeat(np.arange(len(texts)), n_a)
        text = [_joined(pa.array(ids).cast(pa.string()), np.bincount(group, minlength=total), ",") for ids, group in ((a, in_a), (b, in_b))]
        n_groups = np.bincount(of_group, minlength=len(texts))
        # Ids that repeat in a group are one with a number, so a long group without common cuts has few pairs.
        (key_a, times_a), (key_b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((in_a, a), (in_b, b)))
        group_a, n_in_b = key_a >> 32, np.bincount(key_b >> 32, minlength=total)
        begin_b, partners = np.cumsum(n_in_b) - n_in_b, n_in_b[group_a]
        left, right = np.repeat(np.arange(len(key_a)), partners), _runs(begin_b[group_a], partners)
        return {"same": same, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                "groups": _joined(pc.binary_join_element_wise(*text, pa.scalar("|", pa.large_string())), n_groups, ";"),
                "n_pairs": np.bincount(of_group[group_a[left]], minlength=len(texts)),
                "a": key_a[left] & 0xFFFFFFFF, "b": key_b[right] & 0xFFFFFFFF, "n": times_a[left] * times_b[right]}

    def align(self, texts: pa.Array) -> pa.StructArray:
        """The columns of ``SCHEMA`` from ``n_a`` on for an array of texts."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, _WHOLE)
        cut = pc.if_else(whole, pa.scalar(None, pa.large_list(pa.large_string())), pc.split_pattern(texts, " ").cast(pa.large_list(pa.large_string())))
        words = pc.list_flatten(cut).dictionary_encode()
        long_texts = pc.filter(texts, whole)
        unit = self.units(words.dictionary.to_pylist() + long_texts.to_pylist())
        is_whole = whole.to_numpy(zero_copy_only=False)
        sizes = np.where(is_whole, 1, pc.fill_null(pc.list_value_length(cut), 0).to_numpy(zero_copy_only=False))
        doc = np.repeat(np.arange(len(texts)), sizes)
        codes = np.empty(len(doc), np.int64)
        codes[is_whole[doc]] = len(words.dictionary) + np.arange(len(long_texts))
        codes[~is_whole[doc]] = words.indices.to_numpy()
        good = np.bincount(doc, ~unit["same"][codes], len(texts)) == 0
        good &= pc.binary_length(texts).to_numpy() > 0
        doc, codes, sizes = doc[good[doc]], codes[good[doc]], np.where(good, sizes, 0)
        count = lambda name: np.bincount(doc, unit[name][codes], len(texts)).astype(np.int64)
        # Pairs of each text: first its different words, then their pairs.
        key, times = np.unique(doc * len(unit["same"]) + codes, return_counts=True)
        in_doc, used = key // max(1, len(unit["same"])), key % max(1, len(unit["same"]))
        n_pairs = unit["n_pairs"][used]
        at = _runs((np.cumsum(unit["n_pairs"]) - unit["n_pairs"])[used], n_pairs)
        pairs, code = np.unique(unit["a"] << 32 | unit["b"], return_inverse=True)
        key = np.repeat(in_doc, n_pairs) * len(pairs) + code[at]
        order = np.argsort(key, kind="stable")
        key, links = key[order], (np.repeat(times, n_pairs) * unit["n"][at])[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        links, key = np.add.reduceat(links, first) if len(first) else links, key[first]
        of_doc, pair = key // max(1, len(pairs)), pairs[key % max(1, len(pairs))]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(of_doc, minlength=len(texts)))])
        columns = {
            "n_a": count("n_a"), "n_b": count("n_b"), "n_groups": count("n_groups"),
            "n_links": np.array([*map(int, np.bincount(of_doc, links, len(texts)))], np.int64),
            "groups": _joined(pc.take(unit["groups"], pa.array(codes)), sizes, ";").cast(pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)), pa.array(links)], ["a", "b", "n"]))}
        return pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], [*columns])


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document, numbered by ``row``: how many tokens A and B make of a space and its text, their
    ``groups`` (``a1,a2|b1;a3|b2,b3``) and ``links`` (each pair of ids with how often it is linked).

    A text that is NULL, empty, or written with other bytes by a tokenizer has no tokens.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < batch.num_rows:  # at least one text, and about _BYTES_AT_ONCE
                before = size[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(size, before + _BYTES_AT_ONCE)))
                some = batch.slice(begin, end - begin)
                found = aligner.align(some.column("text"))
                names = [f.name for f in found.type]
                yield pa.RecordBatch.from_arrays([some.column("row"), some.column("doc_id"), *found.flatten()], ["row", "doc_id", *names])
                begin = end

    return source.mapInArrow(run, SCHEMA.format(id=source.schema["doc_id"].dataType.simpleString()))


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair ``a``, ``b`` the number of ``documents`` that link it and ``most``, the highest of its ``a``."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counts.withColumn("most", F.max("documents").over(Window.partitionBy("a")))  # a group is no larger than B's vocabulary


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens, groups and links of every document, how many of its links are the most frequent of their A id in all
    documents, and the sum of its links' counts."""
    aligned = align(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(aligned.withColumn("groups", digest), "alignments")
    scores = (aligned.select("row", F.inline("links")).join(link_counts(aligned), ["a", "b"]).groupBy("row")
              .agg(F.sum(F.when(F.col("documents") == F.col("most"), F.col("n")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("n") * F.col("documents")).alias("count_sum")))
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256"))
