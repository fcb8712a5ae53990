"""Counts over the shared trie against every segmentation of each word."""

import random

from spark_dwh.llm.token_counts import WORD_START, count_tokens


def best_count(word, pieces, unknown):
    def ways(rest):
        if not rest:
            yield 0.0, 0
        for end in range(1, len(rest) + 1):
            steps = [(pieces[rest[:end]], 1)] if rest[:end] in pieces else []
            if end == 1:
                size = len(rest[0].encode())
                steps.append((unknown * size, size))
            for score, count in steps:
                for more, others in ways(rest[end:]):
                    yield score + more, count + others
    return -max((round(score, 9), -count) for score, count in ways(word))[1]


def test_equals_every_segmentation(spark):
    rnd = random.Random(9)
    pieces = {p: -rnd.randrange(1, 64) / 8 for p in [WORD_START, "a", "b", "ab", "ba", "aab", WORD_START + "a", WORD_START + "ab", "bb"]}
    texts = [" ".join("".join(rnd.choices("aabbbcé", k=rnd.randrange(1, 8))) for _ in range(rnd.randrange(9))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, " \n ", "ab " * 30_000])), "n_tokens long, text string")
    docs = docs.selectExpr("n_tokens as doc_id", "text", "'x' as n_tokens")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, pieces).collect()}
    unknown = min(pieces.values()) - 10
    for i, text in enumerate(texts):
        assert got[i] == sum(best_count(WORD_START + w, pieces, unknown) for w in text.split()), text
    assert got[40] == got[41] == 0 and got[42] == 30_000 * best_count(WORD_START + "ab", pieces, unknown)
    assert count_tokens(docs.limit(0), pieces).count() == 0
