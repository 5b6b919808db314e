"""Sources mixed to target weights, in an order that is even at every length.

Every source's documents are shuffled and laid end to end, again and again if it must repeat, and cut into blocks of
equally many words.  A van der Corput sequence deals out the order: its points, mapped through the sources' cumulative
numbers of blocks, name the source of each slot, and a source's slots take its blocks in turn.  So any stretch of the
mix holds the sources nearly in their proportions, however small they are.

Only ids and sizes are shuffled.  The result says which words of which document stand where; texts stay in their table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.tables import read_table, written

MOST_REPEATS = 3
BLOCK_WORDS = 1 << 14
_SPACE = r" \x09-\x0D"
_DOCUMENTS_IN_BUCKET = 1_000
_POINTS_IN_BIN, _SLOTS_IN_CHUNK = 64, 1 << 14


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; 0 for NULL.  No list of words is built."""
    marks = F.regexp_replace(F.concat(F.lit("x "), text), f"[^{_SPACE}]++[{_SPACE}]*+", "x")
    return F.coalesce(F.char_length(marks) - 1, F.lit(0)).cast("long")


def _before(column: str, window) -> Column:
    """The sum of ``column`` over the rows before each one."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def share_out(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, a positive ``weight``) with ``target``: its share by weight of the size
    of all sources.

    No target is above ``most_repeats`` times its source's size.  What is above is shared out again by weight among the
    others: every source gets the lesser of its limit and ``weight`` times one level.  Filling up sources in the order in
    which they reach their limits, that level is the highest that is left for the rest at any step.  One task sees one
    row per source.
    """
    limit = most_repeats * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "source")
    total = F.sum("source_size").over(Window.partitionBy())
    left = sources.withColumn("limit", limit).select(
        "*", (total - _before("limit", filling)).alias("words_left"),
        (F.sum("weight").over(Window.partitionBy()) - _before("weight", filling)).alias("weight_left"))
    level = F.max(F.col("words_left") / F.col("weight_left")).over(Window.partitionBy())
    return left.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * level)).select(*sources.columns, "target")


def schedule(sources: DataFrame) -> DataFrame:
    """``slot``, ``source_no`` and ``block`` for every block of ``sources`` (``source_no``, ``blocks``).

    With 2 ** k points the sequence visits every multiple of 1 / 2 ** k once, so each source gets exactly as many slots
    as it has blocks.  Slots are in order, with gaps.
    """
    spark = sources.sparkSession
    spans = sources.where("blocks > 0").select("source_no", "blocks", _before("blocks", Window.orderBy("source_no")).alias("first"))
    n = spans.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (n - 1).bit_length()) if n else 1
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = spark.range(1 << bits).select(F.col("id").alias("slot")).withColumn("point", point).where(F.col("point") < n)
    last = F.col("first") + F.col("blocks") - 1
    binned = spans.withColumn("bin", F.explode(F.sequence(F.expr(f"first div {_POINTS_IN_BIN}"), F.floor(last / _POINTS_IN_BIN))))
    dealt = (points.withColumn("bin", F.expr(f"point div {_POINTS_IN_BIN}")).join(binned, "bin")
             .where(F.col("point").between(F.col("first"), last))
             .select("slot", "source_no", F.expr(f"slot div {_SLOTS_IN_CHUNK}").alias("chunk")))
    # A source's slots are counted by chunks, so that none has all of them in one task.
    chunks = dealt.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    bases = chunks.select("source_no", "chunk", _before("n", Window.partitionBy("source_no").orderBy("chunk")).alias("base"))
    rank = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    return dealt.withColumn("rank", rank).join(bases, ["source_no", "chunk"]).select(
        "slot", "source_no", (F.col("base") + F.col("rank")).alias("block"))


def mix(sized: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents, in the order of ``slot`` and ``place``.

    ``sized`` has a ``row`` number, ``doc_id``, ``source`` and ``size`` (words); ``sources`` each source's ``source_size``
    and ``target``, NULL being a source too.  A piece is ``n_words`` words of a document from ``first_word`` on, in the
    source's ``repeat``-th turn (from 0).  Each source gives its target, rounded to a word.  Documents without words have
    no piece, and rows that share an id are different documents.
    """
    no = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = written(sources.select(F.col("source").alias("of"), "source_size", no.alias("source_no"), F.round("target").cast("long").alias("words"))
                      .withColumn("blocks", F.ceil(F.col("words") / block_words)), "sources")
    filled = sized.where("size > 0")
    buckets = -(-filled.count() // _DOCUMENTS_IN_BUCKET) or 1
    drawn = (filled.join(sources, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("draw", F.xxhash64("doc_id", "size")).withColumn("bucket", F.pmod("draw", F.lit(buckets))))
    sums = drawn.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    bases = sums.select("source_no", "bucket", _before("n", Window.partitionBy("source_no").orderBy("bucket")).alias("base"))
    within = _before("size", Window.partitionBy("source_no", "bucket").orderBy(F.xxhash64("draw"), "doc_id", "size", "row"))
    placed = drawn.withColumn("within", within).join(bases, ["source_no", "bucket"]).withColumn("start", F.col("base") + F.col("within"))
    turns = (placed.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.ceil(F.col("words") / F.col("source_size")).cast("int"))))
             .withColumn("begin", F.col("repeat") * F.col("source_size") + F.col("start"))
             .withColumn("end", F.least(F.col("begin") + F.col("size"), "words")).where("end > begin"))
    cut = (turns.withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}"))))
           .withColumn("from", F.greatest("begin", F.col("block") * block_words))
           .withColumn("to", F.least("end", (F.col("block") + 1) * block_words)))
    return cut.join(schedule(sources), ["source_no", "block"]).select(
        "slot", (F.col("from") - F.col("block") * block_words).alias("place"), "row", "doc_id", "source", "repeat",
        (F.col("from") - F.col("begin")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))


def measure(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``row``, ``doc_id``, ``source`` and ``size`` of every document."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                               F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix as large as all documents, its sources weighing 1, 2, 3, 1, ... in
    the order of their names."""
    sized = measure(read_table(spark, base_dir, "documents"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    sources = written(share_out(sizes.withColumn("weight", weight)), "targets")
    taken = mix(sized, sources).groupBy("row").agg(F.sum("n_words").alias("taken"))
    of = sources.select(F.col("source").alias("of"), "source_size", "target")
    return (sized.join(taken, "row", "left").join(of, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
