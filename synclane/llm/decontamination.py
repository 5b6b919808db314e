"""Benchmark passages in training documents, found through a positional inverted index.

``build_index`` stores the postings of all document words.  The index is cut by documents: one row (a
segment) holds the words of some documents and every position of each word, so segments are
built and searched independently and no word's postings ever meet in one place.  ``search`` looks
each benchmark phrase up in every segment: the position lists of its words, rarest first and shifted by
the word's place in the phrase, are intersected; what is left are exact occurrences.  Proximity matches
hold all words of a phrase in any order within a few words more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from synclane.llm.tables import free_name, read_table, written

# ASCII letters in lower case, digits and everything beyond ASCII make words; the rest separates them.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
SEGMENT_WORDS = 500_000
#: A segment takes some megabytes, and a task that searches the index holds a file's segments at once.
SEGMENTS_PER_FILE = 4
QUERY_BLOCK_WORDS = 1_000_000
_MATCHES = "segment long, doc int, item_id {item}, kind string, start int, length int"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _segment(number: int, ids: list, lengths: list[int], words: list[pa.Array], id_type: pa.DataType) -> pa.RecordBatch:
    """One index row: documents with their word counts; terms with their counts; all positions, term by term."""
    coded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
    codes = coded.indices.to_numpy()
    positions = np.argsort(codes, kind="stable").astype(np.int32)
    row = {
        "segment": pa.array([number], pa.int64()),
        "doc_ids": pa.array([ids], pa.list_(id_type)),
        "n_words": pa.array([lengths], pa.list_(pa.int32())),
        "terms": pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary),
        "counts": pa.array([np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32)], pa.list_(pa.int32())),
        "positions": pa.array([positions], pa.list_(pa.int32())),
    }
    return pa.RecordBatch.from_pydict(row)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The positional index of ``docs``, one row per segment, written to the scratch folder.

    A segment is closed once it has ``segment_words`` words.  Documents without words (a NULL or
    empty text) are listed with none.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, lengths, words, size, kind = [], [], [], 0, None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for one, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = words_of(value.as_py())
                ids.append(one)
                lengths.append(len(found))
                words.append(pa.array(found, pa.binary()))
                size += len(found)
                if size >= segment_words:
                    yield _segment(number, ids, lengths, words, kind)
                    number, ids, lengths, words, size = number + 1, [], [], [], 0
                    pa.default_memory_pool().release_unused()
        if ids:
            yield _segment(number, ids, lengths, words, kind)

    schema = (f"segment long, doc_ids array<{id_type}>, n_words array<int>, terms array<binary>, "
              "counts array<int>, positions array<int>")
    return written(source.mapInArrow(index, schema), "word-index", SEGMENTS_PER_FILE)


class Phrases:
    """A block of benchmark phrases: every window of ``window`` words of each item; a shorter item is
    one phrase."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.terms = sorted({w for _, words in items for w in words})
        code = {w: i for i, w in enumerate(self.terms)}
        self.phrases: list[tuple[object, np.ndarray]] = []
        for item_id, words in items:
            codes = np.array([code[w] for w in words], np.int64)
            for i in range(max(1, len(codes) - window + 1)):
                self.phrases.append((item_id, codes[i:i + window]))

    def search(self, n_words: np.ndarray, terms: pa.Array, counts: np.ndarray, everywhere: np.ndarray,
               slop: int | None) -> Iterator[tuple]:
        """(document number, item, kind, first word, number of words) of each match in a segment."""
        place = pc.index_in(pa.array(self.terms, pa.binary()), value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False)
        ends, doc_ends = np.cumsum(counts), np.cumsum(n_words)

        def positions(term: int) -> np.ndarray:
            return everywhere[ends[place[term]] - counts[place[term]]:ends[place[term]]]

        def inside(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
            """Starts of stretches that lie in one document, and the documents."""
            doc = np.searchsorted(doc_ends, starts, side="right")
            whole = (starts >= 0) & (starts + length <= doc_ends[np.minimum(doc, len(doc_ends) - 1)])
            return starts[whole], doc[whole]

        for item_id, codes in self.phrases:
            if (place[codes] < 0).any():
                continue
            rarest_first = np.argsort(counts[place[codes]], kind="stable")
            first = rarest_first[0]
            anchors = positions(codes[first])
            starts = anchors - first
            for k in rarest_first[1:]:
                if not len(starts):
                    break
                starts = starts[_held(positions(codes[k]), starts + k)]
            starts, found = inside(starts, len(codes))
            for doc, start in zip(found.tolist(), starts.tolist()):
                yield doc, item_id, "phrase", start - int(doc_ends[doc] - n_words[doc]), len(codes)
            if slop is not None:
                rest = anchors[~_held(starts + first, anchors)]
                lists = [positions(c) for c in dict.fromkeys(codes[rarest_first].tolist())]
                near, length = _near(rest, lists, len(codes) + slop)
                for start, size in zip(near, length):
                    kept, doc = inside(np.array([start]), size)
                    if len(kept):
                        yield int(doc[0]), item_id, "proximity", start - int(doc_ends[doc[0]] - n_words[doc[0]]), size


def _held(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted


def _near(anchors: np.ndarray, lists: list[np.ndarray], span: int) -> tuple[list[int], list[int]]:
    """Starts and lengths of the shortest stretches of at most ``span`` words that hold an anchor and a
    word of every list; ``lists[0]`` is the anchors' own."""
    for other in lists[1:]:
        if not len(anchors):
            return [], []
        after = np.searchsorted(other, anchors)
        ahead = other[np.minimum(after, len(other) - 1)] - anchors
        behind = anchors - other[np.maximum(after - 1, 0)]
        anchors = anchors[((ahead >= 0) & (ahead < span)) | ((behind >= 0) & (behind < span))]
    starts, lengths = [], []
    for anchor in anchors.tolist():
        around = sorted((int(p), k) for k, other in enumerate(lists)
                        for p in other[np.searchsorted(other, anchor - span + 1):np.searchsorted(other, anchor + span)])
        best, last = None, {}
        for p, k in around:
            last[k] = p
            if len(last) == len(lists) and (low := min(last.values())) <= anchor <= p and p - low < span:
                best = min(best or (span + 1, 0), (p - low + 1, low))
        if best:
            starts.append(best[1])
            lengths.append(best[0])
    return starts, lengths


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple]]:
    """The benchmark in blocks of about ``block_words`` words, so what a search sends to the tasks is bounded."""
    block, size = [], 0
    for row in items.select(F.col(item_id), F.col(text).cast("binary")).toLocalIterator():
        if words := words_of(row[1]):
            block.append((row[0], words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: DataFrame, items: DataFrame, window: int = 10, slop: int | None = 5, item_id: str = "item_id",
           text: str = "text", block_words: int = QUERY_BLOCK_WORDS) -> DataFrame:
    """Every match of the items' phrases: ``segment``, ``doc`` (its number there), ``item_id``, ``kind``
    (``phrase`` or ``proximity``), ``start`` and ``length`` in words of the document.

    A proximity match holds all different words of a phrase within ``slop`` more words than the phrase has;
    ``slop=None`` looks for exact phrases only.  Items without words match nothing.
    """
    schema = _MATCHES.format(item=items.schema[item_id].dataType.simpleString())
    found = index.sparkSession.createDataFrame([], schema)
    names, types = found.columns, to_arrow_schema(found.schema).types
    for block in _blocks(items, item_id, text, block_words):
        phrases = index.sparkSession.sparkContext.broadcast(Phrases(block, window))

        def look_up(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment, n_words, terms, counts, positions in zip(*batch.columns):
                    matches = phrases.value.search(n_words.values.to_numpy(), terms.values, counts.values.to_numpy(),
                                                   positions.values.to_numpy(), slop)
                    if rows := [(segment.as_py(), *m) for m in matches]:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        found = found.unionByName(
            index.select("segment", "n_words", "terms", "counts", "positions").mapInArrow(look_up, schema))
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int | None = 5, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (ids of
    the items with exact matches) and ``near_items`` (of those with proximity matches).

    Repeated documents and ids are judged row by row; items with one id count as one, and so do those without an id,
    which the lists hold as NULL.
    """
    index = build_index(docs, doc_id, text)
    matches = written(search(index, items, window, slop), "matches")
    exact = matches.where("kind = 'phrase'")
    hit = (exact.select("segment", "doc", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("word"))
           .distinct().groupBy("segment", "doc").agg(F.count("*").alias("n_hit")))
    # A set of bare ids would leave out NULL.
    ids = lambda kind: F.transform(F.collect_set(F.when(F.col("kind") == kind, F.struct("item_id"))), lambda i: i["item_id"])
    named = matches.groupBy("segment", "doc").agg(ids("phrase").alias("items"), ids("proximity").alias("near_items"))
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "one")).select(
        "segment", "doc", F.col("one.doc_ids").alias("doc_id"), F.col("one.n_words").cast("long").alias("n_words"))
    none = F.array().cast(named.schema["items"].dataType)
    return (listed.join(named, ["segment", "doc"], "left").join(hit, ["segment", "doc"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without an exact match of the items' phrases."""
    row = free_name(docs, "row_no")
    kept = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    hit = contamination(kept, items, window, None, row, text).where("n_hit > 0").select(F.col("doc_id").alias(row))
    return kept.join(hit, row, "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of every document repeat ten consecutive words of a benchmark item, and of which items."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
