"""Source mixes: exact shares, even order, and every piece where it says it is."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from synclane.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, slot string"


@pytest.fixture(scope="module")
def rows():
    texts = ["a b c " * n for n in range(1, 40)]
    many = [(i, f"s{i % 4}" if i % 3 else "s0", t, "kept", None) for i, t in enumerate(texts)]
    odd = [(100, None, " \t one\x0btwo\xa0three  four\n"), (101, None, None), (102, "empty", ""), (103, "empty", "  "), (104, "S", "x"),
           (None, "s1", "no id"), (None, "s1", "no id"), (105, "long", "w " * 5000)]
    return [*many, *((*o, None, None) for o in odd), many[5]]


def _targets(sizes):
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, free, found = Fraction(sum(sizes.values())), set(sizes), {}
    while over := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * sizes[s]]:
        total = sum(weights[f] for f in free)
        assert total
        for s in over:
            found[s] = 3 * sizes[s]
        free -= set(over)
        left -= sum(found[s] for s in over)
    return found | {s: left * weights[s] / sum(weights[f] for f in free) for s in free}


def test_each_source_gives_its_target(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mixed_documents(spark, str(tmp_path)).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows]
    sizes = Counter()
    for r, n in zip(rows, words):
        sizes[r[1]] += n
    targets = _targets(sizes)
    assert sorted((str(r["doc_id"]), r["size"], r["source_size"], round(r["target"], 6)) for r in got) == sorted(
        (str(r[0]), n, sizes[r[1]], round(float(targets[r[1]]), 6)) for r, n in zip(rows, words))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 0.5 * (1 + (size == 0)) for (size, target), n in taken.items())
    assert sorted(mixing.mixed_documents(spark, str(tmp_path)).collect(), key=str) == sorted(got, key=str)


def test_order_is_gapless_in_blocks_and_even_over_the_mix(spark, rows):
    sized = mixing.measure(spark.createDataFrame(rows, SCHEMA))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("target", F.col("source_size") * 1.5)
    pieces = sorted(mixing.mix(sized, sources, block_words=16).collect(), key=lambda r: (r["slot"], r["place"]))
    blocks, seen = defaultdict(list), defaultdict(Counter)
    for p in pieces:
        blocks[p["slot"]].append(p)
        seen[p["row"]].update(range(p["first_word"], p["first_word"] + p["n_words"]))
    for block in blocks.values():
        assert len({p["source"] for p in block}) == 1
        place = 0
        for p in block:
            assert p["place"] == place
            place += p["n_words"]
        assert place <= 16
    for r in sized.where("size > 0").collect():  # every word once or twice
        assert set(seen[r["row"]].values()) <= {1, 2} and len(seen[r["row"]]) == r["size"]
    order = [blocks[s][0]["source"] for s in sorted(blocks)]
    share, run = Counter(order), Counter()
    for k, source in enumerate(order, 1):
        run[source] += 1
        assert all(abs(run[s] - k * share[s] / len(order)) < 6 for s in share)


def test_no_words_make_no_mix(spark, tmp_path):
    spark.createDataFrame([(1, "a", None, None, None), (2, None, " ", None, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, mixing.mixed_documents(spark, str(tmp_path)).collect())) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    none = mixing.measure(spark.createDataFrame([], SCHEMA))
    assert mixing.mix(none, none.selectExpr("source", "0L AS source_size", "0D AS target")).collect() == []
