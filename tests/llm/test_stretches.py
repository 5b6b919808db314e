"""Documents find the next one across any number of stretches."""

import random

from synclane.llm import weighted_fingerprints


def test_more_rows_make_more_stretches(spark, monkeypatch):
    monkeypatch.setattr(weighted_fingerprints, "STRETCHES", 2)
    monkeypatch.setattr(weighted_fingerprints, "ROWS_A_STRETCH", 10)
    ids = random.Random(2).sample(range(-500, 500), 235)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    found = weighted_fingerprints.with_next(docs).collect()
    order = sorted(ids, reverse=True)
    assert {r["doc_id"]: r["next_text"] for r in found} == {a: f"text {b}" for a, b in zip(order, order[1:] + order[:1])}
    assert len(found) == len(ids) and 20 <= len({r["stretch"] for r in found}) <= 24
