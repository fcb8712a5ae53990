"""Merged ends and corpus-wide links against a plain comparison of all token ranges."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spark_dwh.llm import token_alignment
from spark_dwh.llm.byte_bpe import byte_characters


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rnd = random.Random(4)
    parts = ["a", "Word", "don't", "12", " ", " ", "  ", "\n", "\t", ".", "é", "日本", "\U0001F468‍\U0001F469", "<s>", "\x00",
             "<|endoftext|>", "unbelievable", "²", "\u0085", "ﬁ"]
    return [None, "", " ", "   ", "a▁b", "x" * 3000, " " * 500, "a  b", "\n  b ", "the same text", "the same text",
            *("".join(rnd.choices(parts, k=15)) for _ in range(300))]


def plain(text, a, b):
    """(ids, byte ranges) of both tokenizers; nothing if either spells other bytes."""
    if not text:
        return None
    shown = {c: i for i, c in enumerate(byte_characters())}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled_a = [bytes(shown[c] for c in a.id_to_token(i)) for i in ids_a]
    spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                 for i in ids_b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return None
    return [(ids, [(e - len(s), e) for s, e in zip(spelled, np.cumsum([len(s) for s in spelled]))])
            for ids, spelled in ((ids_a, spelled_a), (ids_b, spelled_b))]


def plain_links(found):
    (ids_a, ranges_a), (ids_b, ranges_b) = found
    return [(x, y) for x, (s, e) in zip(ids_a, ranges_a) for y, (t, f) in zip(ids_b, ranges_b) if max(s, t) < min(e, f)]


def plain_groups(found):
    (ids_a, ranges_a), (ids_b, ranges_b) = found
    common = sorted({e for _, e in ranges_a} & {e for _, e in ranges_b})
    return [([i for i, (_, e) in zip(ids_a, ranges_a) if low < e <= high], [i for i, (_, e) in zip(ids_b, ranges_b) if low < e <= high])
            for low, high in zip([0, *common], common)]


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_cut_merges_emit_every_overlap_once(piece):
    rnd = random.Random(piece)
    for _ in range(60):
        length = rnd.randrange(1, 40)
        a, b = (np.array(sorted({*rnd.sample(range(1, length + 1), rnd.randrange(length)), length})) for _ in range(2))
        i, j = token_alignment.cuts(a, b, piece)
        assert (np.diff(i + j)[:-1] == piece).all() and (i[-1], j[-1]) == (len(a), len(b))
        found = sorted((int(x), int(y), bool(c)) for part in token_alignment.overlaps(a, b, piece) for x, y, c in zip(*part))
        ranges_a, ranges_b = (list(zip([0, *ends[:-1]], ends)) for ends in (a, b))
        assert found == [(x, y, e == f) for x, (s, e) in enumerate(ranges_a) for y, (t, f) in enumerate(ranges_b)
                         if max(s, t) < min(e, f)]


def test_alignment_and_scores_equal_a_plain_comparison(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "LOOKUP_ROWS", 300)  # several parts
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows = [(i, text, "mine", 1) for i, text in enumerate(texts())] + [(None, "no id", None, None), (3, "again", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, id int")
    aligned = token_alignment.align(docs, token_alignment.read_byte_level(files[0]), token_alignment.read_pieces(files[1]))
    scored = token_alignment.score_links(aligned)
    assert scored.columns == ["doc_id", "id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    parsed = [plain(text, a, b) for _, text, *_ in rows]
    assert sum(p is None for p in parsed) >= 3
    held = Counter(pair for p in parsed if p for pair in set(plain_links(p)))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    expected = []
    for (doc_id, *_, own), p in zip(rows, parsed):
        links, groups = (plain_links(p), plain_groups(p)) if p else ([], [])
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected.append((doc_id, own, listed, *((len(p[0][0]), len(p[1][0])) if p else (0, 0)), len(groups), len(links),
                         sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links)))
    assert sorted(map(tuple, scored.collect()), key=repr) == sorted(expected, key=repr)
    assert token_alignment.score_links(aligned.limit(0)).count() == 0
