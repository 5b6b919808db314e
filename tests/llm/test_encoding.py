"""Texts encoded word by word have the ids of whole texts.  The texts are strings of odd characters made for the test."""

import random

import pyarrow as pa
import pytest

from synclane.llm.encoding import WordEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(name):
    chance = random.Random(4)
    parts = ["a", "B", "İ", "ß", "é", "é", "가", "ᄀ", "中", "ก", "ﬁ", "̇", "1", "12", ".", ",", "'s", "_",
             "</w>", "Ġ", "\U0001f600", "ª", " ", " ", " the", "\n", "\u0085", " "]
    texts = ["".join(chance.choices(parts, k=chance.randrange(1, 30))) for _ in range(5_000)] + ["", None, "word " * 3_000]
    encoder = WordEncoder(tokenizer_file(name))
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in whole]
