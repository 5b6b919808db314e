"""Personal data in texts, and the terms around it that give it away.

Addresses and numbers are found by their form.  What else reveals them is learned from the corpus: a
term that stands in texts with a protected value much more often than chance tells about it.  With ``n(t)`` texts that hold
term t, ``n(e)`` that hold value e and ``n(t, e)`` that hold both, of N texts without copies, the term tells
``log(N * n(t, e) / (n(t) * n(e)))`` of the ``log(N / n(e))`` bits that identify the value.  Terms that tell more than
one share of them are replaced by their kind wherever they stand in a text with the value, those that tell more than a
higher share are removed.

All of this is DataFrame code, and its work grows in proportion to the length of a text and to what is found in it.
Patterns begin only where a run of their characters does and use possessive quantifiers where giving back cannot help, so
very long runs need neither stack nor repeated scans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synclane.llm.copies import repeated_rows
from synclane.llm.tables import free_name, read_table, written

KINDS = ("email", "ip", "card", "phone", "term")
# What a text must hold to be searched for a kind, and the kind's pattern.  An email may also begin where the last one
# ended.  The card pattern asks for 16 digits at once.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[ -]?[0-9]){15,}+"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + IF(i % 2 = 1, int(substr({_DIGITS}, -i, 1)),
    2 * int(substr({_DIGITS}, -i, 1)) - IF(int(substr({_DIGITS}, -i, 1)) > 4, 9, 0))) % 10 = 0"""
CHECKS = {
    "email": "true",
    "ip": rf"m.value RLIKE r'^{_BYTE}(?:\.{_BYTE}){{3}}$'",
    "card": f"CASE WHEN length({_DIGITS}) BETWEEN 16 AND 19 THEN {_LUHN} ELSE false END",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}
GENERALISE_SHARE = 0.7
REMOVE_SHARE = 0.9
#: A term is judged by this many texts with both it and the value at least; copies count once.  Fewer would make every rare
#: word beside an address tell about it.
LEAST_TEXTS = 3
_CHUNK = 256


def _running(values: str, combine: Callable[[str, str], str]) -> str:
    """SQL for what ``combine`` makes of 0 and all values before each one in an array of whole numbers.

    Results are gathered in chunks, as adding to an array copies it.
    """
    return f"""transform(array({values}), v -> aggregate(
        transform(sequence(0, (greatest(size(v), 1) - 1) div {_CHUNK}), k -> aggregate(slice(v, int(k * {_CHUNK} + 1), {_CHUNK}),
            named_struct('end', 0, 'before', CAST(array() AS array<int>)),
            (d, n) -> named_struct('end', {combine('d.end', 'n')}, 'before', concat(d.before, array(d.end))))),
        named_struct('end', 0, 'before', CAST(array() AS array<array<int>>)),
        (d, g) -> named_struct('end', {combine('d.end', 'g.end')},
                               'before', concat(d.before, array(transform(g.before, b -> {combine('d.end', 'b')})))),
        d -> flatten(d.before)))[0]"""


def _matches(kind: str, text: str) -> str:
    """SQL for the valid matches of a kind: an array of (kind, start, end, value), counted in code points.

    The parts between matches and the matches themselves, laid end to end, give the places.
    """
    sign, pattern = PATTERNS[kind]
    sizes = "transform(t.found, (m, i) -> char_length(t.parts[i]) + char_length(m))"
    spans = f"""transform(array(named_struct('found', regexp_extract_all({text}, r'{pattern}', 0), 'parts', split({text}, r'{pattern}', -1))),
        t -> transform(array({_running(sizes, '{} + {}'.format)}), begin -> filter(transform(t.found, (m, i) -> named_struct(
            'kind', {KINDS.index(kind)}, 'start', begin[i] + char_length(t.parts[i]),
            'end', begin[i] + char_length(t.parts[i]) + char_length(m), 'value', m)), m -> {CHECKS[kind]}))[0])[0]"""
    none = "CAST(array() AS array<struct<kind: int, start: int, end: int, value: string>>)"
    return f"CASE WHEN contains({text}, '{sign}') AND {text} RLIKE r'{pattern}' THEN {spans} ELSE {none} END"


def base_spans(text: Column | str) -> Column:
    """Emails, IPv4 addresses, card numbers and phone numbers in a text, by kind and place."""
    return F.expr(f"concat({', '.join(_matches(kind, text) for kind in PATTERNS)})")


def _replaced(text: str, spans: str, piece: str) -> Column:
    """The text in column ``text`` with the ``spans`` of another replaced.

    ``piece`` is SQL for what stands for span ``s``, of which ``past`` is the end of all spans before it.  The text is cut
    into characters once, as finding a place in a string reads all before it.
    """
    ends = "transform(t.spans, s -> s.end)"
    return F.expr(f"""transform(array(named_struct('chars', split(`{text}`, ''), 'spans', array_sort(`{spans}`, (a, b) ->
            CASE WHEN a.start != b.start THEN a.start - b.start ELSE a.end - b.end END))),
        t -> transform(array({_running(ends, "greatest({}, {})".format)}), before -> concat(
            array_join(transform(t.spans, (s, i) -> transform(array(before[i]), past -> concat(
                array_join(slice(t.chars, past + 1, greatest(s.start - past, 0)), ''), {piece}))[0]), ''),
            array_join(slice(t.chars, coalesce(array_max({ends}), 0) + 1, size(t.chars)), '')))[0])[0]""")


def _document_counts(docs: DataFrame, text: str) -> DataFrame:
    """In how many documents each word stands: ``term`` and ``n_texts``."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_texts"))


def disclosing_terms(found: DataFrame, docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Pairs of ``value`` and ``term`` with the ``share`` of the value's information that the term tells.

    ``found`` has ``row``, the ``rest`` of its text without protected values, and its ``values``.  All counts are of texts
    and leave out copies: a passage that is repeated in full or nearly in full says nothing new.
    """
    copies = repeated_rows(docs)
    found, docs = found.join(copies, "row", "left_anti"), docs.join(copies, "row", "left_anti")
    held = found.select("row", F.explode("values").alias("value"))
    values = written(held.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= least_texts), "values")
    holders = held.join(values, "value").groupBy("row").agg(F.collect_list("value").alias("often"))
    terms = F.array_distinct(F.split(F.lower("rest"), r"[^\p{L}\p{N}]+"))
    both = found.join(holders, "row").select("often", F.explode(terms).alias("term")).where("term != ''").select(
        F.explode("often").alias("value"), "term")
    pairs = both.groupBy("value", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= least_texts)
    total = docs.agg(F.count("*").alias("n"))
    counted = pairs.join(_document_counts(docs, "text"), "term").join(values, "value").join(F.broadcast(total))
    tells = F.log(F.col("n") * F.col("n_both") / (F.col("n_texts") * F.col("n_value"))) / F.log(F.col("n") / F.col("n_value"))
    return counted.where("n > n_value").select("value", "term", tells.alias("share"))


def find_personal_data(docs: DataFrame, row: str, text: str, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``row`` and ``spans`` of the documents that hold any: (kind, start, end, share) each, in order.

    ``row`` names a column with a different value in each row.  A NULL text holds nothing.
    """
    rows = docs.select(F.col(row).alias("row"), F.col(text).alias("text"))
    spans = rows.select("row", "text", base_spans("text").alias("spans")).where("size(spans) > 0")
    blanks = "repeat(' ', greatest(s.end - greatest(s.start, past), 0))"  # all else keeps its place
    found = written(spans.select("row", "spans", _replaced("text", "spans", blanks).alias("rest"), F.array_distinct("spans.value").alias("values")), "personal-data")
    telling = written(disclosing_terms(found, rows, least_texts).where(F.col("share") >= GENERALISE_SHARE), "telling-terms")
    told = found.select("row", F.explode("values").alias("value")).join(telling, "value").groupBy("row", "term").agg(F.max("share").alias("share"))
    # One character stands between two pieces, so their lengths give the places.
    pieces = found.join(told.select("row").distinct(), "row", "left_semi").select("row", F.posexplode(F.split("rest", r"[^\p{L}\p{N}]", -1)).alias("i", "word"))
    end = F.sum(F.char_length("word") + 1).over(Window.partitionBy("row").orderBy("i")).cast("int") - 1
    placed = pieces.select("row", F.lower("word").alias("term"), (end - F.char_length("word")).alias("start"), end.alias("end"))
    terms = placed.where("term != ''").join(told, ["row", "term"])
    every = found.select("row", F.explode("spans").alias("s")).select("row", "s.kind", "s.start", "s.end", F.lit(1.0).alias("share")).unionByName(
        terms.select("row", F.lit(KINDS.index("term")).alias("kind"), "start", "end", "share"))
    return every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "share"))).alias("spans"))


def sanitise(docs: DataFrame, text: str = "text", least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``docs`` with personal data replaced by its kind, as ``<email>``, and telling terms by ``<term>`` or nothing.

    All rows stay, also repeated ones; a text without personal data stays as it is.
    """
    row, spans = free_name(docs, "row_no"), free_name(docs, "spans")
    kept = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    found = find_personal_data(kept, row, text, least_texts).withColumnsRenamed({"row": row, "spans": spans})
    names = ", ".join(f"'<{k}>'" for k in KINDS)
    mark = f"IF(s.kind = {KINDS.index('term')} AND s.share >= {REMOVE_SHARE}, '', array({names})[s.kind])"
    clean = _replaced(text, spans, f"IF(s.start < past, '', {mark})")
    return kept.join(found, row, "left").withColumn(text, F.when(F.col(spans).isNull(), F.col(text)).otherwise(clean)).select(*docs.columns)


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = written(read_table(spark, base_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "documents")
    found = docs.select("row", "doc_id").join(find_personal_data(docs, "row", "text"), "row", "left")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    joined = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.lit(list(KINDS))[s["kind"]], s["start"], s["end"])), ","), F.lit(""))
    number = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))), F.lit(0)).cast("long")
    return found.select("doc_id", *(number(k).alias(f"n_{k}") for k in KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
