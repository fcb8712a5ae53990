"""Retrieval: exact search equals brute force, thresholds are strict, prompts and fallbacks."""

from __future__ import annotations

import numpy as np


def _frames(spark, notes, questions):
    n = spark.createDataFrame([(i, f"p{i}.md", f"text {i}", v) for i, v in notes],
                              "doc_id long, path string, text string, embedding array<float>")
    q = spark.createDataFrame([(i, f"question {i}", v) for i, v in questions],
                              "query_id long, text string, embedding array<float>")
    return n, q


def test_encoder_is_deterministic_and_whole_text(spark):
    from spark_dwh.operators.embedding import HashingEncoder, embed_text
    df = spark.createDataFrame([(i, "word " * i) for i in range(70)], "id long, text string")
    a = {r["id"]: r["embedding"] for r in embed_text(df).collect()}
    b = HashingEncoder()([("word " * 5)])[0]
    assert len(a) == 70 and all(len(v) == 128 for v in a.values())
    assert max(abs(x - y) for x, y in zip(a[5], b)) < 1e-7
    assert not any(a[0])
