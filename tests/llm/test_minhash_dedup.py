"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from spark_dwh.llm.minhash_dedup import chunks_for, keep_first, linked_forest, near_duplicates


def brute(rows, size, percent):
    """doc_id -> smallest doc_id reachable over all linked pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] != root[b]:
                    both = len(sets[a] & sets[b])
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        root[a] = root[b] = min(root[a], root[b])
                        changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in root}


def made_up_rows():
    """Made-up texts: chains of edits, exact copies, short and empty texts, odd white space."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve", "日本", "x y"]
    rows = []
    for _ in range(12):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([4, 60, 200]))]
        for _ in range(12):
            rows.append((len(rows) + 1, " ".join(words)))
            for _ in range(rnd.choice([0, 1, 2])):
                words = list(words)
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
    return rows + [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE\x0b"), (905, "one two"),
                   (906, "one  Two"), (907, "é"), (908, "É"), (909, "long " * 30000)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows, size, percent)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"t{i}" for i in range(80))
    rows = [(5, text, 1), (5, text, 1), (None, text, 2), (None, "alone here now", 3), (7, None, 4), (5, "another text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class long")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (7, 7, True),
                          (5, 5, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_blocks_keep_every_connection():
    rnd = np.random.default_rng(3)
    base = np.arange(1000, dtype=np.uint64)
    rows = [(i, np.unique(np.concatenate([base[i * 9:i * 9 + 200], rnd.integers(2000, 9000, 3).astype(np.uint64)])))
            for i in range(60)]
    whole = linked_forest(rows, [], 85)
    parts = linked_forest(rows[:30], [], 85) + linked_forest(rows[30:], [], 85) + linked_forest(rows[:30], rows[30:], 85)

    def groups(links):
        root = list(range(60))
        for a, b in links:
            root = [root[b] if r == root[a] else r for r in root]
        return {frozenset(i for i in range(60) if root[i] == r) for r in root}
    assert groups(whole) == groups(parts)
    assert chunks_for(0.85) < chunks_for(0.8)


def test_different_texts_with_one_id_or_none_stay(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, text), (5, text), (5, other), (5, third), (5, third), (None, text + " more"), (None, "alone here"),
            (None, "on its own"), (None, None), (7, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id, r.text) for r in keep_first(docs).collect()), key=str)
    assert kept == sorted([(1, text), (5, other), (5, third), (None, "alone here"), (None, "on its own"), (None, None),
                           (7, ""), (7, "")], key=str)
