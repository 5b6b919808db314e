"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For each of the ``SAMPLES`` numbers of a
fingerprint, every word draws two gamma numbers and a uniform one from its own hash; they turn its weight
into a quantised one and a score, and the word with the least score is the sample, with its quantised weight.  Two
texts agree at a number with a probability of their generalised Jaccard similarity: the sum of the lesser
weights over the sum of the greater.

All of this is DataFrame code.  Texts are shuffled once, to bring each next to its successor; words are counted
and sampled where their document is.
"""

from __future__ import annotations

from math import ceil, isqrt, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.tables import read_table, written

SAMPLES = 32
#: The order of documents is cut into stretches of about equal numbers of rows: this many, and more where they would
#: have over ROWS_A_STRETCH rows.
STRETCHES = 2_048
ROWS_A_STRETCH = 100_000
#: What the pattern for white space matches.
_BLANKS = " \t\n\x0b\f\r"


def _sample(i: int) -> Column:
    """Sample ``i`` as one number: the least score in the upper half, a hash of word and quantised weight below.

    ``word`` is a hash and ``log_n`` the logarithm of its weight.  Parts of two more hashes are the uniform numbers;
    minus the logarithm of a product of two of them is a Gamma(2, 1) number.
    """
    a, b = f"xxhash64(word, {2 * i})", f"xxhash64(word, {2 * i + 1})"
    gamma = lambda h, bits, shift: (f"({2 * bits * log(2)}D - ln((double({h} & {(1 << bits) - 1}) + 0.5D) * "
                                    f"(double(shiftrightunsigned({h}, {shift}) & {(1 << bits) - 1}) + 0.5D)))")
    r, c, beta = gamma(a, 32, 32), gamma(b, 24, 16), f"double(shiftrightunsigned({b}, 40)) / {1 << 24}D"
    level = f"(log_n / {r} + {beta})"
    score = f"(ln({c}) - log_n - {r} * (1D - {level} + floor({level})))"
    return F.expr(f"min(shiftleft(bigint({score} * {1 << 24}D), 32) | (xxhash64(word, bigint(floor({level}))) & {(1 << 32) - 1}))")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, which tell the rows apart, and ``fingerprint``: SAMPLES numbers of 32 bits.

    Words are what white space separates, in lower case; white space around the text changes nothing.  Equal texts have
    equal fingerprints; texts without words are alike, and so are NULL ones.  If ``texts`` is already partitioned by one of ``keys``, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANKS)), r"\s+")).alias("word"))
    weights = words.select(*keys, F.xxhash64("word").alias("word")).groupBy(*keys, "word").agg(
        F.ln(F.count("*").cast("double")).alias("log_n"))
    least = weights.groupBy(*keys).agg(*(_sample(i).alias(f"s{i}") for i in range(SAMPLES)))
    return least.select(*keys, F.array(*(F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(SAMPLES))).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of numbers in which two fingerprints agree: an estimate of generalised Jaccard similarity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / F.lit(SAMPLES)


def _stretch(ids: DataFrame, doc_id: str) -> Column:
    """The number of an id's stretch, from approximate quantiles; rows without an id are in the first."""
    stretches = max(STRETCHES, ceil(ids.count() / ROWS_A_STRETCH))
    shares = [i / stretches for i in range(1, stretches)]
    bounds = sorted(set(ids.agg(F.percentile_approx(doc_id, shares, stretches * 8)).first()[0] or [0]))
    a_group = isqrt(len(bounds))  # a row is compared with the first of each group, then within its group
    groups = [bounds[i:i + a_group] for i in range(0, len(bounds), a_group)]
    below = lambda values: F.size(F.filter(values, lambda b: b <= F.col(doc_id)))
    group = F.greatest(below(F.lit([g[0] for g in groups])), F.lit(1))
    return (group - 1) * a_group + below(F.element_at(F.array(*(F.lit(g) for g in groups)), group))


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the ``next_text`` in descending order of id, and after the last the first's.

    ``stretch`` and ``place`` tell the rows apart, ``next_stretch`` and ``next_place`` name the next one.  Rows with
    one id are in the order of their texts' hashes; rows without an id come last.  A NULL text is empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select(_stretch(rows, "doc_id").alias("stretch"), "doc_id", F.xxhash64("text").alias("tie"), "text")
    # The first row of each stretch also follows the last one of the stretch above it: one row for each
    # of them.
    every = Window.orderBy("stretch")
    heads = rows.groupBy("stretch").agg(F.max(F.struct("doc_id", "tie")).alias("head")).select(
        "stretch", "head.*", F.coalesce(F.lead("stretch").over(every), F.first("stretch").over(every)).alias("after"))
    same = lambda c: F.col(f"rows.{c}").eqNullSafe(F.col(f"heads.{c}"))
    guests = rows.alias("rows").join(F.broadcast(heads).alias("heads"), [same("stretch"), same("doc_id"), same("tie")]).select(
        F.col("after").alias("stretch"), "rows.doc_id", "rows.tie", "rows.text", F.col("rows.stretch").alias("home"))
    order = Window.partitionBy("stretch").orderBy(F.col("home").isNotNull(), F.desc("doc_id"), F.desc("tie"))
    placed = rows.withColumn("home", F.lit(None).cast("int")).unionByName(guests).select(
        "stretch", "doc_id", "text", "home", F.row_number().over(order).alias("place"),
        F.lead("text").over(order).alias("next_text"), F.lead("home").over(order).alias("next_home"))
    return placed.where("home IS NULL").select(
        "stretch", "place", "doc_id", "text", "next_text", F.coalesce("next_home", "stretch").alias("next_stretch"),
        F.when(F.col("next_home").isNull(), F.col("place") + 1).otherwise(1).alias("next_place"))


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is the start of the next document."""
    docs = with_next(read_table(spark, base_dir, "documents"))
    size, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    # What else is known about a document is a third version of it, with an empty text, so texts are shuffled once.
    facts = F.struct("doc_id", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "next_stretch", "next_place")
    version = lambda text, facts: F.struct(text.alias("text"), facts.alias("facts"))
    keys = ["stretch", "place"]
    versions = docs.select(*keys, facts.alias("facts"), edited.alias("edited"), "text").select(*keys, F.posexplode(F.array(
        version(F.col("text"), F.when(F.lit(False), F.col("facts"))), version(F.col("edited"), F.when(F.lit(False), F.col("facts"))),
        version(F.lit(""), F.col("facts")))).alias("version", "v")).select(*keys, "version", "v.*")
    prints = written(fingerprints(versions, [*keys, "version", "facts"]), "fingerprints")
    own = prints.where("version = 0").select(*keys, "fingerprint")
    copy = prints.where("version = 1").select(*keys, F.col("fingerprint").alias("edited_fingerprint"))
    named = prints.where("version = 2").select(*keys, "facts.*")
    after = own.select(*(F.col(k).alias(f"next_{k}") for k in keys), F.col("fingerprint").alias("next_fingerprint"))
    digits = lambda c: F.array_join(F.transform(c, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
    return named.join(own, keys).join(copy, keys).join(after, ["next_stretch", "next_place"]).select(
        "doc_id", "n_chars", "edited_sha256", digits("fingerprint").alias("fingerprint"),
        digits("edited_fingerprint").alias("edited_fingerprint"), likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
