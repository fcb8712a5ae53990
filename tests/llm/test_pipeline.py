"""The stages in sequence, on a small table with odd rows."""

import random

import corpus_pipeline


def test_stages_run_in_sequence_and_keep_clean_documents(spark):
    # Made-up documents: unrelated texts, near copies, short and empty texts, a made-up address.
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]
    rows = [(i, " ".join(rnd.choices(words, k=120)), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " more", "en", "s0", 0) for i in range(10)]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, "few words", "en", "s1", 0),
             (203, " ".join(words[:80]) + " mail some.one@example.org now", None, None, 3), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        seen[name] = docs.toPandas()
    assert sorted(seen["quality rules"].doc_id) == sorted([0, *range(60), *range(100, 110), 203])
    assert sorted(seen["near duplicates"].doc_id) == [*range(60), 203]
    mail = seen["personal data"].set_index("doc_id").text
    assert mail[203].endswith("mail [email] now") and mail[1] == rows[1][1]
    assert set(seen["source mix"].doc_id) <= set(mail.index) and seen["source mix"].doc_id.value_counts().max() <= 2
    assert len(seen["tokens"]) == len(seen["source mix"]) and (seen["tokens"].n_tokens > 0).all()
