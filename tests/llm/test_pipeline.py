"""The whole corpus pipeline on a small folder.  All texts and the address are made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from synclane.llm.encoding import tokenizer_file
from synclane.session import scratch_root

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "ri", "mu", "te") for b in ("lan", "sor", "vik", "den") for c in ("", "o", "ers")]


def _prose(chance, n=120):
    return " ".join(" ".join(chance.choices(WORDS, k=n // 10)).capitalize() + "." for _ in range(10))


def _ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def test_only_good_new_and_clean_text_is_packed(spark, tmp_path):
    chance = random.Random(6)
    texts = {i: _prose(chance) for i in range(80)}
    texts |= {i: " ".join(chance.choices(["!!!", "###", "0", "$$ 1", "click"], k=60)) for i in range(80, 140)}
    passage = " ".join(chance.choices(WORDS, k=14))
    texts[200] = texts[3]
    texts[201] = f"{_prose(chance)} {passage} {_prose(chance)}"
    texts[202] = f"{_prose(chance)} Write to someone@example.org now. {_prose(chance)}"
    texts[203] = _prose(chance, 6_000)
    texts[204] = None
    folder = f"{tmp_path}/data"
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in range(140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    before = set(os.listdir(scratch_root(spark).removeprefix("file:")))
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {i for row in packed for i in row["doc_ids"]}
    assert kept == {*range(80), 202, 203}  # of equal texts the first one stays
    assert all(0 < len(_ids(row)) <= 2048 for row in packed)
    decode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).decode
    text = " ".join(decode(_ids(row)) for row in packed)
    assert "someone@example.org" not in text and "Write to" in text and passage not in text
    left = set(os.listdir(scratch_root(spark).removeprefix("file:"))) - before
    tables = [f for f in left if os.path.isdir(f"{scratch_root(spark).removeprefix('file:')}/{f}/table")]
    assert len(tables) == 1 and tables[0].startswith("packing")
