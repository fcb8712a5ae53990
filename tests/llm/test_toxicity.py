"""Held-out accuracy on texts made up for the test."""

import random

from spark_dwh.llm import toxicity


def test_held_out_accuracy(spark):
    rnd = random.Random(6)
    plain = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(300)]
    rude = ["grumbleface", "nastywort", "vilebeak"]  # invented words that stand for insults

    def text(toxic):
        words = rnd.choices(plain, k=rnd.randrange(20, 80))
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(rude))
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.where("doc_id < 800"), docs)
    scored = toxicity.score(docs.where("doc_id >= 800"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.label) for r in scored) >= 0.98 * len(scored)
    assert len(model["feature"]) < 100  # the penalty leaves few weights

    odd = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (None, "Grumbleface, NASTYWORT! vilebeak " * 5000, 0.0)],
                                "doc_id long, text string, score double")
    score = {r.doc_id: r.score for r in toxicity.score(odd, model).collect()}
    assert score[1] == score[2] < 0.5 < score[None] <= 1
    assert toxicity.score(odd.limit(0), model).count() == 0


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, label int")
    assert toxicity.score(docs, toxicity.fit(docs, docs)).first().score == 0.5


def test_copies_do_not_fill_the_training_sample(spark):
    # Invented words stand for insults.
    rows = [(f"calm{i} words here", 0) for i in range(100)] + [(f"grumbleface{i % 2} said{i}", 1) for i in range(100)]
    copied = rows + [row for row in rows[:100] for _ in range(30)]
    once, often = (toxicity.fit(docs, docs, most_rows=150) for docs in (
        spark.createDataFrame([(i, *row) for i, row in enumerate(x)], "doc_id long, text string, label int") for x in (rows, copied)))
    assert len(once["feature"]) and all((once[k] == often[k]).all() for k in once)
