"""Branch-and-bound search against scoring every pair."""

import numpy as np

from spark_dwh.llm.exact_search import top_k

SCHEMA = "id long, vector array<long>"


def test_equals_scoring_every_pair(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-900, 900, (300, 70)) * random.choice([0, 1, 30], (300, 1))
    vectors[50:60] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [None] * 70), (None, [1] * 70), (902, [5, 6])], SCHEMA)
    got = top_k(table.where("id % 10 = 0"), table, k=7, query_block=8, block=64).collect()
    want = set()
    for q in range(0, 300, 10):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], SCHEMA)
    assert sorted(map(tuple, top_k(table, table).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert top_k(table.limit(0), table).count() == top_k(table, table.limit(0)).count() == 0
