"""Chosen rows are found exactly, and texts stay where they are."""

import random

import pytest

from spark_dwh.llm import marks, minhash_dedup, mixing


@pytest.mark.parametrize("bits", [8, 1 << 27])
def test_flags_are_exact_however_full_the_bitmap_is(spark, monkeypatch, bits):
    monkeypatch.setattr(marks, "MOST_BITS", bits)
    rows = spark.range(-300, 300).withColumnRenamed("id", "key")
    got = marks.flagged(rows.union(rows), "key", "odd", rows.where("key % 2 <> 0"), rows.where("key % 2 = 0")).collect()
    assert sorted((r.key, r.odd) for r in got) == sorted(2 * [(i, i % 2 != 0) for i in range(-300, 300)])
    none = marks.flagged(rows, "key", "odd", rows.limit(0), rows)
    assert none.count() == none.where("not odd").count() == 600


def test_texts_are_not_shuffled_to_find_the_rows_that_stay(spark):
    # Made-up texts: 2,000 unrelated ones, each with a copy.
    rnd = random.Random(3)
    texts = [" ".join(str(rnd.randrange(10 ** 6)) for _ in range(12)) for _ in range(2000)]
    docs = spark.createDataFrame([(i, texts[i % 2000], f"s{i % 3}") for i in range(4000)], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # less than one id per document takes
    try:
        kept, mixed = minhash_dedup.keep_first(docs), mixing.repeat(docs, [5, 2, 1], 150)
        for found in (kept, mixed):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan
        assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(2000))
        wanted = {r.doc_id: r.copies for r in mixing.mix(docs, [5, 2, 1], 150).where("copies > 0").collect()}
        assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == wanted
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
