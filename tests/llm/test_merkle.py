"""Roots and proofs against trees built by plain Python, and tampered rows that no longer lead to the root."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spark_dwh.llm import merkle

SCHEMA = "doc_id long, text string, lang string, root int, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree, and each leaf's siblings in order."""
    siblings, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for k, at in enumerate(where):
            siblings[k] += runs[at // 8][:at % 8] + runs[at // 8][at % 8 + 1:]
            where[k] = at // 8
        nodes = ["".join(run) for run in runs]
        nodes = [sha(x) for x in nodes]
    return nodes[0], siblings


def rows():
    rnd = random.Random(3)
    made = [(i, "é" * rnd.randrange(9), "en", 1, "x") for i in range(600)]
    made += [(i + 1000, None if i % 3 else "", lang, None, None) for lang, n in
             [(None, 9), ("de", 1), ("Zz", 8), ("日本", 65), ("", 2)] for i in range(n)]
    made += [(5, "again", "en", 2, "y"), (5, "again", "en", 2, "y"), (None, "no id", "en", 3, "z"), (None, None, None, None, None)]
    made += [(i, "many", f"group {i}", 0, "") for i in range(70)]
    return made


@pytest.mark.parametrize("picked", [rows(), rows()[:1], rows()[:9]])
def test_manifest_equals_plain_trees(spark, picked):
    docs = spark.createDataFrame(picked, SCHEMA).withColumn("leaf", merkle.leaf_digest("doc_id", "lang", "text"))
    found = merkle.manifest(docs, "lang", ["doc_id"])
    assert found.columns == ["doc_id", "text", "lang", "place", "leaf", "subroot", "root", "path"]
    found = found.select("*", merkle.folded("leaf").alias("folded"), merkle.proof_digest().alias("proof"),
                         merkle.folded(F.sha2(F.lit("changed"), 256)).alias("tampered")).collect()

    groups = {}
    for doc_id, text, lang, *_ in picked:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([x[2] for x in sorted(groups[g])]) for g in names}
    root, upper = tree([built[g][0] for g in names])
    expected = sorted((x[2], built[g][0], sha("".join(siblings + upper[k]))) for k, g in enumerate(names)
                      for x, siblings in zip(sorted(groups[g]), built[g][1]))
    assert sorted((r.leaf, r.subroot, r.proof) for r in found) == expected
    assert all(r.root == r.folded == root != r.tampered for r in found)


def test_an_empty_table_gives_an_empty_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit(""))
    assert merkle.manifest(docs, "lang", ["doc_id"]).count() == 0
