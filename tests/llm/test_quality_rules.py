"""Counts against plain Python on random texts; frequent lines on small rows."""

import random
import re
from collections import Counter

from spark_dwh.llm import quality_rules

SCHEMA = "doc_id long, text string, source string, frequent_lines string, host string"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rnd = random.Random(1)
    texts = ["", " \n\t", "one", "a b c a b c a", "é 日本 #$ <x>\x0b\x0c\r\n x", "a a a a a"]
    texts += ["".join(rnd.choice(["a", "b", "cd", " ", " ", "\n", "\t", "#", " "]) for _ in range(rnd.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", "x", "y") for i, t in enumerate(texts)] + [(None, None, None, None, None)], SCHEMA)
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        r, want = rows[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert rows[None].n_words == 0 and not rows[None].kept


def test_frequent_lines_go_and_depleted_documents_with_them(spark):
    rnd = random.Random(2)

    def own(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    notice = own(40)
    rows = [(i, f"{own(60)}\n {notice.upper()} \n{own(5)}", "a", "mine", "h") for i in range(6)]
    rows += [(10, f"{notice}\n{own(12)}", "a", None, None), (11, f"{notice}\n{own(12)}", "b", None, None)]
    rows += [(20 + i, rows[7][1], "b", None, None) for i in range(9)]  # copies are one document
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r for r in quality_rules.keep_good(docs, line_limit=5).collect()}
    assert set(kept) == {*range(6), 11, *range(20, 29)}
    assert all(notice.upper() not in kept[i].text and kept[i].text.count("\n") == 1 and kept[i].frequent_lines == "mine" for i in range(6))
    assert kept[11].text == rows[7][1]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_documents_of_mostly_shared_text_count_each(spark):
    rnd = random.Random(3)

    def own(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    passage = "\n".join(own(30) for _ in range(10))
    rows = [(i, f"{passage}\n{own(15)}", "a", None, None) for i in range(12)]
    rows += [(20 + i, own(60), "a", None, None) for i in range(3)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, SCHEMA), line_limit=10).collect()
    assert {r.doc_id for r in kept} == {20, 21, 22}
