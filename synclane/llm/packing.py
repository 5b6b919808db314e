"""Packing of tokenised documents into training sequences of one length, with as few as possible.

The linear grouping scheme, on counts per length: large pieces are put in descending order and cut into
groups of equal size, each rounded up to its longest piece; sequences are planned over these few sizes;
actual pieces then take the planned places, and small pieces go where they fit best.  Plans are made
on the driver from one count per length, so their size does not depend on the number of documents, and
say which ranks of a length go where.  Spark ranks the pieces and places them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.encoding import tokenizer_file, word_encoder
from synclane.llm.tables import read_table, written

SEQUENCE_LENGTH = 2048
GROUPS = 1024
#: Pieces of at most this share of a sequence are small.
SMALL_SHARE = 1 / 8


def tokenise(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``length`` ids: ``row_no``, ``doc_id``, ``piece`` (from 0), ``start``,
    ``length``, ``ids`` (little-endian unsigned 32-bit) and their ``ids_crc32``.

    Every document, also a NULL or empty one, ends with ``end_id``.  Of a longer one all pieces but the first
    are full.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    most = length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            of, pieces, starts, lengths, ids = [], [], [], [], []
            for k, found in enumerate(encoder.encode(batch.column("text"))):
                found = np.append(found, np.uint32(end_id)).astype("<u4")
                bounds = [0, *range(len(found) % most or most, len(found) + 1, most)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    of.append(k)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(found[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    pieces = source.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")
    return written(pieces.select(F.monotonically_increasing_id().alias("row_no"), "*",
                                 F.crc32("ids").alias("ids_crc32")), "pieces")


def ranked(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``rank``: 0, 1, 2 ... among the rows with an equal ``key`` (a whole number), in no set order.

    Each task numbers its own rows; what other tasks have before it is added from counts per task, so a
    common key is never gathered.
    """
    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        seen: Counter = Counter()
        for frame in frames:
            before = frame[key].map(lambda k: seen[k]).astype("int64")
            own = frame.groupby(key).cumcount()
            seen.update(frame[key].value_counts().to_dict())
            yield frame.assign(task=TaskContext.get().partitionId(), rank=own + before)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    numbered = written(df.mapInPandas(number, f"{schema}, task int, rank long"), "ranks")
    sizes = numbered.groupBy("task", key).agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("task", key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return numbered.join(base, ["task", key]).withColumn("rank", F.col("rank") + F.col("base")).drop("task", "base")


class Fill:
    """Plans configurations: which sizes share a sequence, and how often."""

    def __init__(self, sizes: dict[int, int], capacity: int):
        self.left, self.capacity = dict(sizes), capacity

    def _sums(self) -> list[int]:
        """Bit s of entry n is set if n of the sizes left add up to s."""
        layers, most = [1], (1 << (self.capacity + 1)) - 1
        for _ in range(self.capacity // min(self.left)):
            layers.append(0)
            for size in self.left:
                layers[-1] |= layers[-2] << size & most
        return layers

    def _fullest(self, first: int, layers: list[int]) -> Counter:
        """The largest size with others that leave the least room."""
        config, room = Counter([first]), self.capacity - first
        while True:
            best, n = max(((layer & (1 << (room + 1)) - 1).bit_length() - 1, -n) for n, layer in enumerate(layers))
            if best <= 0:
                return config
            for size in self.left:
                if size <= best and config[size] < self.left[size] and layers[-n - 1] >> (best - size) & 1:
                    config[size] += 1
                    room -= size
                    break
            else:
                smaller = [s for s in self.left if s <= room and config[s] < self.left[s]]
                if not smaller:
                    return config
                config[max(smaller)] += 1
                room -= max(smaller)

    def configurations(self) -> Iterator[tuple[Counter, int]]:
        """Configurations and how many sequences have each, until every size is used up."""
        layers = self._sums() if self.left else []
        while self.left:
            config = self._fullest(max(self.left), layers)
            times = min(self.left[s] // n for s, n in config.items())
            for size, n in config.items():
                self.left[size] -= n * times
            yield config, times
            if 0 in self.left.values():
                self.left = {s: n for s, n in self.left.items() if n}
                layers = self._sums() if self.left else []


def plan_large(lengths: dict[int, int], capacity: int, groups: int) -> tuple[pd.DataFrame, int]:
    """Where large pieces go, from the number of pieces of each length: runs of positions in descending order of
    length (``begin``), each with its first ``sequence`` and how many pieces a sequence takes (``each``); and the
    number of sequences."""
    order = sorted(lengths, reverse=True)
    total = sum(lengths.values())
    step = max(1, -(-total // groups))
    ends = np.cumsum([lengths[s] for s in order])
    begins: defaultdict[int, list[list[int]]] = defaultdict(list)
    sizes: Counter = Counter()
    for a in range(0, total, step):  # groups of one rounded size are one size
        size, n = order[int(np.searchsorted(ends, a, side="right"))], min(step, total - a)
        begins[size].append([a, n])
        sizes[size] += n
    runs, sequence = [], 0
    for config, times in Fill(sizes, capacity).configurations():
        for size, each in config.items():
            need, first = each * times, 0
            while need:
                begin, n = begins[size][0]
                used = min(n, need)
                runs.append((begin, sequence, first, each))
                begins[size][0] = [begin + used, n - used]
                if used == n:
                    begins[size].pop(0)
                need, first = need - used, first + used
        sequence += times
    return pd.DataFrame(runs, columns=["begin", "sequence", "first", "each"]).sort_values("begin"), sequence


def plan_small(lengths: dict[int, int], rooms: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where small pieces go, longest first and each into the least room that holds it.

    ``rooms`` has the number of sequences by room left.  A row sends the pieces of a ``length`` from rank ``begin``
    on to the sequences with ``room``, from rank ``target`` on, ``each`` to a sequence; room ``capacity`` stands for
    new sequences.
    """
    bins = defaultdict(list)
    for room, n in rooms.items():
        bins[room].append((room, 0, n))
    left, fresh, runs = sorted(bins), 0, []
    for length in sorted(lengths, reverse=True):
        begin, end = 0, lengths[length]
        while begin < end:
            at = bisect_left(left, length)
            if at == len(left):
                need = -(-(end - begin) // (capacity // length))
                room, (origin, target, n) = capacity, (capacity, fresh, need)
                fresh += need
            else:
                room = left[at]
                origin, target, n = bins[room].pop()
                if not bins[room]:
                    left.pop(at)
            each = min(room // length, end - begin)
            used = min(n, (end - begin) // each)
            runs.append((length, begin, origin, target, each))
            begin += used * each
            for rest, (a, b) in ((room - each * length, (target, target + used)), (room, (target + used, target + n))):
                if b > a:
                    if not bins[rest]:
                        insort(left, rest)
                    bins[rest].append((origin, a, b - a))
    return pd.DataFrame(runs, columns=["length", "begin", "room", "target", "each"]).sort_values(["length", "begin"])


def _counts(df: DataFrame, key: str) -> dict[int, int]:
    """Rows by ``key``, which has as many values as a sequence has ids at most."""
    return {row[0]: row[1] for row in df.groupBy(key).count().collect()}


def place(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, groups: int = GROUPS) -> DataFrame:
    """``row_no``, ``sequence_id`` and ``offset`` of every piece, from ``row_no`` and ``length``."""
    by_length = ranked(pieces.select("row_no", "length"), "length")
    lengths = _counts(pieces, "length")
    limit = int(capacity * SMALL_SHARE)
    large = {s: n for s, n in lengths.items() if s > limit}
    plan, sequences = plan_large(large, capacity, groups)
    longer = {s: sum(n for t, n in large.items() if t > s) for s in large}

    def to_sequences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begins = plan["begin"].to_numpy()
        for frame in frames:
            position = frame["length"].map(longer).to_numpy(dtype="int64") + frame["rank"].to_numpy()
            run = plan.iloc[np.searchsorted(begins, position, side="right") - 1]
            nth = position - run["begin"].to_numpy() + run["first"].to_numpy()
            yield frame[["row_no", "length"]].assign(sequence_id=run["sequence"].to_numpy() + nth // run["each"].to_numpy())

    placed = by_length.where(F.col("length") > limit).mapInPandas(
        to_sequences, "row_no long, length long, sequence_id long")
    placed = written(placed, "large-pieces")
    rooms = ranked(placed.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room")).where("room > 0"), "room")
    small_plan = plan_small({s: n for s, n in lengths.items() if s <= limit}, _counts(rooms, "room"), capacity)

    def to_rooms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = small_plan["length"].to_numpy() * (1 << 40) + small_plan["begin"].to_numpy()
        for frame in frames:
            run = small_plan.iloc[np.searchsorted(key, frame["length"] * (1 << 40) + frame["rank"], side="right") - 1]
            nth = frame["rank"].to_numpy() - run["begin"].to_numpy()
            yield frame[["row_no", "length"]].assign(
                room=run["room"].to_numpy(), rank=run["target"].to_numpy() + nth // run["each"].to_numpy())

    small = by_length.where(F.col("length") <= limit).mapInPandas(
        to_rooms, "row_no long, length long, room long, rank long")
    small = small.join(rooms, ["room", "rank"], "left").select(
        "row_no", "length", F.coalesce("sequence_id", F.col("rank") + sequences).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_no").rowsBetween(Window.unboundedPreceding, -1)
    return placed.unionByName(small).select(
        "row_no", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """The pieces of ``docs`` (see ``tokenise``) with ``sequence_id`` and ``offset``."""
    pieces = tokenise(docs, tokenizer, end_id, length, doc_id, text)
    return pieces.join(place(pieces, length), "row_no")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per training sequence: ``sequence_id``, its ``ids`` and the ``doc_ids`` of its pieces, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 ids."""
    packed = pack(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
