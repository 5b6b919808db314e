"""Corpus operators against plain Python on small tables that hold odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from synclane.llm import (decontamination, language, licences, near_duplicates, packing, personal_data, quality, tables, token_store,
                          toxicity, weighted_fingerprints)
from synclane.llm.encoding import tokenizer_file
from synclane.session import new_scratch

SCHEMA = "doc_id long, text string, lang string, row_no string, fingerprint string"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "mu", "te") for b in ("lan", "sor", "vik", "den", "pum", "zo")]


def _texts():
    pick = random.Random(5)
    prose = [" ".join(pick.choice(WORDS) for _ in range(n)) for n in (40, 60, 80, 35, 50, 900, 45)]
    return [*prose, prose[0], prose[1] + " end", None, "", " ", "one", "two words", prose[0], "a  b\n c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", "kept", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2], (None, "two words", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_link_as_all_pairs_do(spark):
    pick = random.Random(1)
    prints = {pick.getrandbits(63) for _ in range(60)}
    prints |= {p ^ 1 << pick.randrange(63) ^ 1 << pick.randrange(63) for p in list(prints)[:40] for _ in range(3)}
    root = {p: p for p in prints}

    def find(p):
        return p if root[p] == p else find(root[p])
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                root[max(find(a), find(b))] = min(find(a), find(b))
    table = spark.createDataFrame([(p, p) for p in prints], "doc_id long, fingerprint long")
    found = {r["fingerprint"]: r["component_id"] for r in near_duplicates.group_fingerprints(table, 2).collect()}
    assert found == {p: find(p) for p in prints}


def test_near_duplicates_odd_rows(docs, empty):
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in groups}
    assert by_id[7] == by_id[14] == 0 and by_id[9] == by_id[10] == by_id[11] == 9 and by_id[None] == 13
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(by_id.values()))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_contamination_as_by_scanning(spark, docs, empty):
    texts = _texts()
    items = [(1, " ".join(texts[0].split()[5:25])), (2, "ONE"), (3, None), (4, " ".join(texts[5].split()[300:309])), (5, "nowhere to be found")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in decontamination.contamination(docs, table, slop=3).where("doc_id IS NOT NULL").collect():
        words, hit, found = split(texts[row["doc_id"]]), set(), set()
        for item, text in items:
            item_words = split(text)
            for i in range(max(1, len(item_words) - 9) if item_words else 0):
                window = item_words[i:i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        assert (row["n_words"], row["n_hit"], set(row["items"])) == (len(words), len(hit), found)
    assert decontamination.contamination(empty, table).count() == 0
    assert decontamination.contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "x ba ko y ri mu z"), (2, "ba ko x x x x x ri mu")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "mu ko ba ri")], "item_id long, text string")
    near = {r["doc_id"]: r["near_items"] for r in decontamination.contamination(docs, items, slop=2).collect()}
    assert near == {1: [7], 2: []}


def test_personal_data(spark, empty):
    text = "Ää a.b@c.example.org, 10.0.0.256 10.0.0.25, +1 (212) 555-0100, 4111 1111 1111 1111, 4111111111111112"
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "9" * 20_000 + "a." * 9_000, "c")], "doc_id long, text string, spans string")
    clean = {r["doc_id"]: r for r in personal_data.sanitise(docs).collect()}
    assert clean[1]["text"] == "Ää <email>, 10.0.0.256 <ip>, <phone>, <card>, 4111111111111112"
    assert clean[2]["text"] is None and len(clean[3]["text"]) == 38_000 and clean[1]["spans"] == "a"
    assert personal_data.sanitise(empty).count() == 0


def _spans(text):
    """Base spans by plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, (pattern, fine) in enumerate(kinds) for m in re.finditer(pattern, text) if fine(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    pick = random.Random(9)
    parts = ["a", "é", "🎉", "@", ".", "b@c.d", "_x@y.z", "-", " ", "1", "10.0.0.1", "255.256.1.1", ".5", "4111 1111 1111 1111", "+", "+1 (212) 555-0100",
             "%", "z@mail.example.com", "(", "00"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 30))) for _ in range(1500)]
    texts += ["a@b.c " * 700, "x" * 5_000 + "@y.z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row int, text string")
    found = {r["row"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for r in docs.select("row", personal_data.base_spans("text").alias("spans")).collect()}
    assert found == {i: _spans(t) for i, t in enumerate(texts)}


def test_personal_data_in_very_long_texts(spark):
    """A million letters without a blank and 50,000 addresses in one text; either takes hours if work grows with the square."""
    texts = ["f" * 1_000_000 + " z@mail.example.com", "7" * 1_000_000, " ".join(f"n{i}@mail.example.com" for i in range(50_000))]
    clean = {r["i"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()}
    assert clean == {0: "f" * 1_000_000 + " <email>", 1: texts[1], 2: " ".join(["<email>"] * 50_000)}


def test_terms_that_tell(spark):
    pick = random.Random(3)
    other = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    rows = [(i, f"{other(9)} Zanzibor {pick.choice(WORDS)} z@mail.example.com {other(9)}" if i < 8 else other(30)) for i in range(300)]
    found = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any("Zanzibor" in r["text"] or "@" in r["text"] for r in found)
    assert {r["doc_id"]: r["text"] for r in found}[200] == dict(rows)[200]


def test_terms_that_tell_in_fixed_wording_and_far_away(spark):
    pick = random.Random(8)
    other = lambda n: " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))
    signed = [f"Quillam {other(40)} Regards Quillam Office z@mail.example.com" for _ in range(6)]
    letter = f"{other(30)} Ostrander {other(30)} y@mail.example.com"
    rows = list(enumerate([*signed, letter, letter, letter + " end", letter + " more", *(other(40) for _ in range(300))]))
    found = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Quillam" in text or "@" in text for text in found.values())
    assert all("Ostrander" in found[i] for i in range(6, 10)) and found[200] == dict(rows)[200]


def test_licences(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "text"), ("a/b/d.txt", "x\nLicensed under CC BY-NC 4.0.\ny"),
            ("e/f.txt", None), (None, "text"), ("a/g.txt", "a licence to be silly")]
    found = {r["path"]: r["licence"] for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": "MIT", "a/b/c.txt": "MIT", "a/b/d.txt": "CC-BY-NC-4.0", "e/f.txt": None, None: None, "a/g.txt": "MIT"}


MIT = """MIT License

Copyright (c) 2020 Someone Somewhere

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
GPL = """/* This file is part of Something.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <https://www.gnu.org/licenses/>. */
int main() { return 0; }"""
BSD = """# Copyright (c) 2020, Someone
# All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
#
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
#
"""
BSD_NAMES = """# 3. Neither the name of Someone nor the names of its
#    contributors may be used to endorse or promote products derived from
#    this software without specific prior written permission.
#
"""
BSD_END = """# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
# AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
MPL = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_licences_in_their_real_wordings(spark):
    wordings = [
        (MIT, "MIT"), (GPL, "GPL-3.0"), (GPL.replace("version 3", "version 2"), "GPL-2.0"), (BSD + BSD_NAMES + BSD_END, "BSD-3-Clause"),
        (GPL.replace("GNU General", "GNU Lesser General"), "LGPL-3.0"), (BSD + BSD_END, "BSD-2-Clause"), (MPL, "MPL-2.0"),
        ("# SPDX-License-Identifier: MIT\nimport os", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "GPL-2.0-only OR MIT"),
        ("Copyright 2020 Someone. All rights reserved.", "LicenseRef-all-rights-reserved"),
        ("x\nLicensed under the Apache\nLicense, Version 2.0", "Apache-2.0"), ("Licensed under the Apache License, Version 1.1", None),
        ("Licensed under the GNU GPLv3", "GPL-3.0"), ("We had to license the hall; the rights were reserved for the band.", None),
        ("This work is licensed under the GNU General Public License.", "GPL-1.0-or-later"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0")]
    rows = [(f"{i}/a.txt", text) for i, (text, _) in enumerate(wordings)] + [("p/LICENSE", MIT), ("p/q/r.py", "pass")]
    found = {r["path"]: r["licence"] for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{i}/a.txt": licence for i, (_, licence) in enumerate(wordings)} | {"p/LICENSE": "MIT", "p/q/r.py": "MIT"}


def test_weighted_fingerprints_estimate_jaccard(spark):
    pick = random.Random(4)
    rows = []
    for i in range(200):
        a = [pick.choice(WORDS) for _ in range(60)]
        b = a[:40] + [pick.choice(WORDS) for _ in range(20)]
        same, every = Counter(a) & Counter(b), Counter(a) | Counter(b)
        rows += [(i, 0, " ".join(a), sum(same.values()) / sum(every.values())), (i, 1, " ".join(b), None)]
    prints = weighted_fingerprints.fingerprints(spark.createDataFrame(rows, "i long, side int, text string, jaccard double"), ["i", "side"])
    sides = [prints.where(F.col("side") == s).select("i", F.col("fingerprint").alias(f"f{s}")) for s in (0, 1)]
    near = sides[0].join(sides[1], "i").agg(F.avg(weighted_fingerprints.likeness("f0", "f1"))).first()[0]
    assert abs(near - np.mean([r[3] for r in rows[::2]])) < 0.03


def test_next_document(docs):
    found = weighted_fingerprints.with_next(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    texts = [t or "" for t in _texts()]
    assert {r["doc_id"]: r["next_text"] for r in found} == {i: texts[i - 1] for i in range(len(texts))}


def test_packing(docs, empty):
    packed = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), length=64)
    rows = packed.orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]] and r["ids_crc32"] == zlib.crc32(r["ids"])
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= sum(filled.values()) / 64 * 1.1 + 1
    assert packed.where("start = 0").count() == docs.count()
    assert packing.pack(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_token_store_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path, file = new_scratch(spark, "store"), tokenizer_file("word_bpe_49k.json")
    token_store.write_store(docs, path, file, end_id=2, shard_bytes=500)
    rows = token_store.read_store(spark, path).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == [None, *sorted(i for i in ids if i is not None)] and len(ids) == docs.count()
    encode = Tokenizer.from_file(file).encode
    for before, r in zip([None, *rows], rows):
        assert r["start"] == (before["start"] + before["n_tokens"] if before else 0)
        text = "two words" if r["doc_id"] is None else _texts()[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == [*encode(text, add_special_tokens=False).ids, 2]
    assert [r["doc_id"] for r in token_store.read_store(spark, path, only=[5]).collect()] == [5]


def test_classifiers_on_held_out_rows(spark, empty):
    pick = random.Random(6)
    rows = []
    for i in range(1_500):
        toxic, good = i % 5 == 0, i % 3 > 0
        words = [pick.choice(WORDS) for _ in range(30)] + (["nasty"] if toxic else [])
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    learn, test = table.where("doc_id < 1000"), table.where("doc_id >= 1000")
    model, trees = toxicity.train(learn, learn), quality.train(learn, learn)
    right = test.select((toxicity.score(test, model) >= 0.5) == (F.col("toxic") == 1), (quality.score(test, trees) >= 0.7) == (F.col("quality") == 1))
    assert np.mean(right.collect(), axis=0).min() > 0.97
    none = table.limit(0)
    assert empty.select(toxicity.score(empty, toxicity.train(none, none)), quality.score(empty, quality.train(none, none))).count() == 0


def test_language(spark):
    pick = random.Random(7)
    of = {"aa": "the and ing tion her was".split(), "bb": "der und ung lich ein keit".split()}
    rows = [(i, lang, " ".join(pick.choice(of[lang]) + pick.choice(of[lang]) for _ in range(20))) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (900, "aa", None), (901, None, "12 34"), (902, None, "x" * 5_000)], "doc_id long, lang string, text string")
    model = language.train(table.where("doc_id < 100"), language.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    found = {r["doc_id"]: r for r in table.select("doc_id", "lang", language.identify(table, model).alias("f")).collect()}
    assert all(found[i]["f"]["lang"] == found[i]["lang"] for i in range(100, 200))
    assert found[900]["f"]["lang"] == found[901]["f"]["lang"] == "und" and 0 <= found[902]["f"]["score"] <= 1


def test_language_learns_from_all_of_a_long_word():
    same = "x" * language.LONGEST_WORD
    model = language.fit({"aa": {same + "ab" * 20: 5}, "bb": {same + "cd" * 20: 5}}, {c: i for i, c in enumerate("xabcd", 1)})
    assert model.predict(pa.array(["abab", "cdcd"]))[0] == ["aa", "bb"] and model.probability[2, 0] > 0.2 > model.probability[2, 1]


def test_language_sums_all_cuts_of_words_of_any_length():
    pick = random.Random(8)
    pieces = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "ba", "aba", "b" * 16, "ab" * 15], 1)}
    chance = np.array([[pick.random() / 9 + 1e-9 for _ in range(2)] for _ in range(len(pieces) + 1)])
    model = language.Model(pieces, ["aa", "bb"], chance)
    words = ["a", "", "ab" * 40, "b" * 100, "x", *("".join(pick.choice("aaabbbx") for _ in range(n)) for n in range(1, 90))]
    for word, found in zip(words, model.log_likelihood(words)):
        text, sums = "▁" + word, [np.ones(2)]
        for end in range(1, len(text) + 1):
            cuts = [(start, pieces.get(text[start:end], 0 if end - start == 1 else None)) for start in range(end)]
            sums.append(sum(sums[start] * chance[piece] for start, piece in cuts if piece is not None))
        assert np.allclose(found, np.log(sums[-1]), rtol=1e-5)
    assert np.isfinite(model.log_likelihood(["x" * 20_000])).all()


def test_marks_alone_are_no_letters():
    model = language.fit({"aa": {"ab": 5, "️": 9}, "bb": {"cd": 5}}, {c: i for i, c in enumerate("abcd", 1)})
    names, scores = model.predict(pa.array(["❤️ 12", "❤️ ab", "́", None, ""]))
    assert names == ["und", "aa", "und", "und", "und"] and scores[[0, 2, 3, 4]].max() == 0


def test_white_space_around_a_text_changes_no_fingerprint(spark):
    texts = ["", " ", "\n\t", None, "a b", " a  b ", "\r\na\tB\f"]
    rows = weighted_fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), ["i"]).collect()
    found = {r["i"]: tuple(r["fingerprint"]) for r in rows}
    assert len(found) == len(texts) and len({found[i] for i in range(4)}) == len({found[i] for i in range(4, 7)}) == 1
    assert found[0] != found[4]


def test_benchmark_items_without_an_id_count(spark):
    phrase = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"so {phrase} it"), (2, "none of it")], "doc_id long, text string")
    items = spark.createDataFrame([(None, phrase), ("x", phrase), (None, "none of that")], "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
    assert sorted(found[1]["items"], key=str) == [None, "x"] and found[1]["n_hit"] == 10
    assert found[2]["items"] == [] and found[2]["n_hit"] == 0


def test_index_files_hold_few_segments(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text")).coalesce(1)
    index = decontamination.build_index(docs, segment_words=3)
    files = index.groupBy(F.input_file_name()).count().select("count").collect()
    assert sum(n for n, in files) == 20
    assert max(n for n, in files) <= decontamination.SEGMENTS_PER_FILE


def test_contamination_over_an_index_of_many_files(spark, monkeypatch):
    monkeypatch.setattr(decontamination.build_index, "__defaults__", ("doc_id", "text", 10))
    phrase = " ".join(f"w{i}" for i in range(10))
    text = F.when(F.col("id") % 3 == 0, f"so {phrase} it").otherwise("none of it")
    docs = spark.range(60).select(F.col("id").alias("doc_id"), text.alias("text")).coalesce(1)
    items = spark.createDataFrame([("x", phrase)], "item_id string, text string")
    written, files = decontamination.written, []
    monkeypatch.setattr(decontamination, "written", lambda *args: files.append(written(*args)) or files[-1])
    found = {r["doc_id"]: r["n_hit"] for r in decontamination.contamination(docs, items, slop=None).collect()}
    assert found == {i: 10 if i % 3 == 0 else 0 for i in range(60)}
    index = files[0]
    assert len(index.inputFiles()) >= index.count() / decontamination.SEGMENTS_PER_FILE > 1


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    docs = spark.range(40).select(F.expr("repeat('a', 500000)").alias("text")).coalesce(1)
    found = [n for n, in tables.written(docs.mapInArrow(sizes, "bytes long"), "sizes").collect()]
    assert sum(found) >= 40 * 500_000 and max(found) < 6_000_000
