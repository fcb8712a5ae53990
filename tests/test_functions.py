"""Column helpers agree with the string semantics they reproduce."""

from __future__ import annotations

import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_dwh.functions import py_strip, title_case, url_quote

TEXTS = st.text(alphabet=st.sampled_from(list("aZ é-'ß\t\n  　\x1c/~*+%,.Йй7_") + ["日"]), max_size=12)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=20, max_size=20))
def test_strip_and_quote_match_python(spark, values):
    assert _apply(spark, py_strip, values) == [v.strip() for v in values]
    assert _apply(spark, url_quote, values) == [urllib.parse.quote(v) for v in values]


def test_title_case_examples(spark):
    values = ["anne-marie o'NEIL", "saint-peterburg", "  ivan\tpetrov ", "ёлка-палка", "x2y 3d", "", None]
    assert _apply(spark, title_case, values) == ["Anne-Marie O'Neil", "Saint-Peterburg", "  Ivan\tPetrov ",
                                                 "Ёлка-Палка", "X2y 3d", "", None]


def test_url_quote_example(spark):
    assert _apply(spark, url_quote, ["a b/c~d*e"]) == ["a%20b/c~d%2Ae"]
