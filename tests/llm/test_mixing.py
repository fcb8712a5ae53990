"""Targets by hand, and whole copies that meet them."""

import random

from pyspark.sql import functions as F

from spark_dwh.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies string, _id int"


def table(spark):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randrange(1, 60), rnd.choice("aaaaaabc"), "mine", 7) for i in range(2000)]
    return spark.createDataFrame(rows + [(5000 + i, "x y z", None, None, None) for i in range(50)]
                                 + [(6000, None, "a", None, None), (6001, "", "empty", None, None)], SCHEMA)


def test_sources_meet_their_targets(spark):
    rows = mixing.mix(table(spark), [5, 2, 1], 150).collect()
    sources = {r.source: (r.source_size, r.target) for r in rows}
    total = sum(size for size, _ in sources.values())
    assert abs(sum(target for _, target in sources.values()) - 1.5 * total) < 1e-3
    for source, (size, target) in sources.items():
        assert target <= 2 * size
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 120
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_priors_tilt_the_rates_and_targets_hold(spark):
    docs = table(spark).where("source in ('a', 'b')")
    prior = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    rows = mixing.mix(docs, [1], 80, prior).collect()
    even, odd = ({r.rate for r in rows if r.source == "a" and r.doc_id % 2 == k} for k in (0, 1))
    assert abs(max(even) / max(odd) - 3) < 1e-6
    for source in "ab":
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.rate for r in mine) - mine[0].target) < 1e-3 * mine[0].target


def test_repeat_keeps_columns_and_reruns_agree(spark):
    docs = table(spark)
    first, second = (sorted(r.doc_id for r in mixing.repeat(docs, [5, 2, 1], 150).collect()) for _ in range(2))
    taken = {r.doc_id: r.copies for r in mixing.mix(docs, [5, 2, 1], 150).collect()}
    assert first == second == sorted(i for i, n in taken.items() for _ in range(n))
    assert mixing.repeat(docs, [1]).columns == docs.columns
    assert mixing.repeat(docs.limit(0), [1]).count() == 0


def test_documents_without_own_id_are_not_multiplied(spark):
    rows = [(None, f"text {i} of ten words a b c d e f", "a") for i in range(40)]
    rows += [(7, f"other {i} of ten words a b c d e f", "b") for i in range(5)] + [(8, "equal rows of ten words a b c d", "c")] * 6
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.repeat(docs, [1], 150).collect()
    taken = {s: [r.text for r in found if r.source == s] for s in "abc"}
    assert [len(taken[s]) for s in "abc"] == [55, 10, 12]  # equal shares, but no source more than twice
    assert max(taken["a"].count(text) for text in taken["a"]) == 2
