"""Token alignment against cutting whole texts at common offsets, on odd and ordinary texts."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from synclane.llm import alignment
from synclane.llm.encoding import tokenizer_file

PARTS = ["the", "word", " ", "  ", "\n", "\t", "é", "中文", "▁", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "\x00", "　", "\xa0", "'s", "1234",
         "🎉", "=", "-", "\r\n", "​", "ﬁ", "don't", "ا", "\x85"]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def _texts():
    pick = random.Random(3)
    mixed = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(1, 12))) for _ in range(400)]
    prose = [" ".join(pick.choice(["alignment", "of", "tokens", "unbelievable,", "Zeichenkette", "x1"]) for _ in range(60)) for _ in range(5)]
    return [*mixed, *prose, prose[0], None, "", " ", "a", "a ", "=" * 3000, "ab" * 2000 + " end"]


def _expected(aligner, text):
    """Counts, groups as text and links of a text that is encoded whole."""
    real = f" {text}".encode()
    rows = [(aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.a_bytes), (aligner.b.encode(text), aligner.b_bytes)] if text else []
    if not text or any(b"".join(table[i] for i in ids) != real for ids, table in rows):
        return (0, 0, 0), "", Counter()
    at = []
    for ids, table in rows:
        ends, end = [], 0
        for i in ids:
            ends.append(end := end + len(table[i]))
        at.append(list(zip(ends, ids)))
    links, groups, last = Counter(), [], 0
    for cut in sorted({e for e, _ in at[0]} & {e for e, _ in at[1]}):
        a, b = ([i for e, i in side if last < e <= cut] for side in at)
        links.update((x, y) for x in a for y in b)
        groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
        last = cut
    return (len(at[0]), len(at[1]), len(groups)), ";".join(groups), links


def test_groups_and_links_equal_common_cuts(aligner):
    texts = _texts()
    for text, got in zip(texts, aligner.align(pa.array(texts, pa.string())).to_pylist()):
        counts, groups, links = _expected(aligner, text)
        assert ((got["n_a"], got["n_b"], got["n_groups"]), got["groups"]) == (counts, groups)
        assert {(p["a"], p["b"]): p["n"] for p in got["links"]} == links and got["n_links"] == links.total()


def test_counts_cover_all_documents(spark, aligner, tmp_path):
    texts = _texts()[380:]
    rows = [(i, t, "kept", None) for i, t in enumerate(texts)] + [(None, "the word", None, None)]
    spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, row string, n_a string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = [(i, *_expected(aligner, t)) for i, t, *_ in [*rows, rows[-1]]]
    count = Counter(pair for *_, links in found for pair in links)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = [(i, *counts, links.total(), sum(n for (a, b), n in links.items() if count[a, b] == most[a]),
                 sum(n * count[pair] for pair, n in links.items()), groups and hashlib.sha256(groups.encode()).hexdigest())
                for i, counts, groups, links in found]
    assert sorted(map(tuple, alignment.aligned_documents(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).collect() == []
