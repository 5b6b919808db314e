"""Vector codes against a search of all entries, on small tables with odd rows."""

import hashlib
from collections import defaultdict
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from synclane.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def _nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def _expected(rows):
    fine = [(i, v, label) for i, v, label, *_ in rows if v and len(v) == 8 and all(x is not None and isfinite(x) for x in v)]
    whole = [[floor(1024 * float(np.float32(x))) for x in v] for _, v, _ in fine]
    cut = [[v[p:p + 2] for p in range(0, 8, 2)] for v in whole]
    first = {i: c for (i, *_), c in sorted(zip(fine, cut), key=lambda r: (r[0][0] is None, r[0][0] or 0, r[1]), reverse=True)}
    order = sorted(first, key=lambda i: (i is None, i or 0))[:256]
    books = [[first[i][p] for i in order] for p in range(4)]
    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for parts in cut:
                members[_nearest(parts[p], book)[1]].append(parts[p])
            for k, found in members.items():
                book[k] = [sum(x) // len(found) for x in zip(*found)]
    out, sums = [], defaultdict(int)
    for (i, _, label), parts in zip(fine, cut):
        near = [_nearest(parts[p], books[p]) for p in range(4)]
        out.append((i, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), label))
        sums[label] += out[-1][2]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted(((i, code, error, sums[label]) for i, code, error, label in out), key=str), hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(4)
    many = [(int(i), [float(x) for x in pick.normal(0, .3, 8)], int(i) % 3 or None, "kept", None) for i in pick.permutation(600)]
    flat = [(1000 + i, [0.5, -0.5] * 4, 7, None, None) for i in range(40)]  # equal vectors, equally near entries
    odd = [(2000, None, 1, None, None), (2001, [], 1, None, None), (2002, [0.1] * 7 + [None], 1, None, None), (2003, [nan] * 8, 1, None, None),
           (2004, [inf] * 8, 1, None, None), (2005, [0.1] * 12, 1, None, None), (None, [0.2] * 8, None, None, None), (2006, [30000.0] + [0.0] * 7, 5, None, None)]
    return [*many, *flat, *odd, many[0]]


def test_codes_equal_a_search_of_all_entries(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    expected, digest = _expected(rows)
    assert sorted(((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in got), key=str) == expected
    assert {r["codebooks_sha256"] for r in got} == {digest}


def test_nearest_prefers_the_lower_index_and_stays_exact_on_large_numbers():
    entries = np.array([[5, 5], [0, 0], [5, 5], [-3, 13], [2 ** 28, -2 ** 28]])
    index, distance = vector_codes.nearest(np.array([[5, 5], [5, 6], [1, 9], [2 ** 28, 1 - 2 ** 28]]), entries)
    assert index.tolist() == [0, 0, 0, 4] and distance.tolist() == [0, 1, 32, 1]


def test_decoded_vectors_differ_by_the_stated_error(spark, rows):
    whole, width = vector_codes.whole_vectors(spark.createDataFrame(rows[:300], SCHEMA))
    books = vector_codes.learn_codebooks(whole, width, entries=16)
    found = vector_codes.decode(vector_codes.encode(whole, books), books).join(whole.withColumnRenamed("vector", "real"), "vec_id").collect()
    assert len(found) == 300
    for r in found:
        assert r["error"] == sum((round(a * 1024) - b) ** 2 for a, b in zip(r["vector"], r["real"]))


def test_no_vectors_give_no_codes(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, None, None)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compressed_embeddings(spark, str(tmp_path)).collect() == []
