"""The registered corpus queries on small made-up tables, against plain Python versions of what they return."""

import hashlib
import os
import random
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spark_dwh.llm import queries
from tests.llm.test_merkle import leaf, sha, tree
from tests.llm.test_token_alignment import plain, plain_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents():
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcdeORST", k=rnd.randrange(1, 9))) for _ in range(400)] + ["é", "日本", "12", "\n", "a▁b"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randrange(1, 90))), rnd.choice(["en", "de", "", None]), f"s{i % 3}", i) for i in range(150)]
    return rows + [(200, None, "en", None, None), (201, "", "fr", "s1", 0), (202, "long " * 3000, None, "s2", 15000), (203, rows[0][1], "en", "s0", 1)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{root}/documents.parquet")
    return root


def test_tampered_documents_fail_their_proof(spark, folder, documents):
    found = {r.doc_id: r for r in queries.tamper_check(spark, folder).collect()}
    leaves = {d: leaf(d, source, lang, n, text) for d, text, lang, source, n in documents}
    groups = {}
    for d, _, lang, *_ in sorted(documents):
        groups.setdefault(lang, []).append(d)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([leaves[d] for d in groups[g]]) for g in names}
    root, upper = tree([built[g][0] for g in names])
    assert len(found) == len(documents)
    for k, g in enumerate(names):
        for d, siblings in zip(groups[g], built[g][1]):
            r = found[d]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaves[d], built[g][0], root, sha("".join(siblings + upper[k])))
    for d, text, *_ in documents:
        unharmed = zlib.crc32(str(d).encode()) % 3 or text is None or text == text.lower()
        assert found[d].verified == (found[d].folded_root == root) == bool(unharmed)
    assert {r.verified for r in found.values()} == {True, False}


def test_aligned_groups_have_their_digest(spark, folder, documents):
    files = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(files, "byte_bpe_50k.json"))
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(files, "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in queries.tokenizer_links(spark, folder).collect()}
    assert len(found) == len(documents)
    for d, text, *_ in documents:
        parsed = plain(text, a, b)
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in plain_groups(parsed)) if parsed else ""
        assert found[d].groups_sha256 == (hashlib.sha256(listed.encode()).hexdigest() if parsed else "")
        assert found[d].n_a == (len(parsed[0][0]) if parsed else 0) and (found[d].count_sum > 0) == bool(parsed)


def test_pieces_of_all_documents_are_placed(spark, folder, documents):
    found = queries.training_sequences(spark, folder)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = found.collect()
    assert {r.doc_id for r in rows} == {d for d, *_ in documents}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, offset, length), (t, after, _) in zip(places, places[1:]):
        assert after == (offset + length if s == t else 0)
    assert len({s for s, *_ in places}) == -(-sum(r.length for r in rows) // 2048)
