"""Ids against the tokenizers library, gapless sequences, and their number against best-fit packing of single pieces."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spark_dwh.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rnd = random.Random(3)
    parts = ["a", "Word", "I'LL", "12", " ", "  ", "\n", "\t", "\x1c", "\u0085", "　", ".", "é", "e", "́", "̧", "日本", "ΑΣ",
             "<|endoftext|>", "<|endof", "\x00", "ᄀ", "ᅡ", "İ", "‍"]
    return [None, "", " ", "word " * 7000, "x" * 9000, "same", "same", *("".join(rnd.choices(parts, k=12)) for _ in range(2000))]


def best_fit(counts: dict[int, int], capacity: int) -> int:
    """Sequences that single pieces need, longest first, each in the smallest gap."""
    gaps = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("capacity", [1, 2, 3, 10, 48, 100])
def test_plan_fills_sequences_without_gaps_or_overlaps(capacity):
    rnd = random.Random(capacity)
    for _ in range(60):
        counts = Counter(min(capacity, 1 + int(rnd.expovariate(rnd.choice([3, 8]) / capacity))) for _ in range(rnd.randrange(1, 150)))
        placed = packing.plan(counts, capacity)
        lengths = sorted(counts.elements())
        filled = {}
        for number, length in enumerate(lengths):
            run = max(p for p in placed if p.number <= number)
            assert run.length == length
            before = number - run.number
            filled.setdefault(run.sequence + before // run.each, []).append((run.offset + before % run.each * length, length))
        for pieces in filled.values():
            ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
            assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= capacity
        assert len(filled) <= best_fit(counts, capacity)


def test_pieces_hold_whole_texts_and_fill_sequences(spark, path):
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts()
    rows = [(i, text, "mine", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, offset int")
    packed = packing.pack(packing.token_pieces(docs, packing.read_tokenizer(path)))
    found = packed.collect()
    assert packed.columns == ["doc_id", "place", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]

    whole = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found) == sum(-(-len(ids) // 2048) for ids in whole.values())
    for (doc_id, piece), r in pieces.items():
        assert r.ids == whole[doc_id][2048 * piece:2048 * piece + 2048] and r.start == 2048 * piece
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    built = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(built[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in found)
    assert sum(map(len, built.values())) == sum(map(len, whole.values()))
    assert len(built) == -(-sum(map(len, whole.values())) // 2048)


def test_ties_repeated_ids_and_empty_tables(spark, path):
    docs = spark.createDataFrame([(1, "same")] * 3000 + [(None, None)] * 5, "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.read_tokenizer(path))
    places = [(r.sequence_id, r.offset) for r in packing.pack(pieces).collect()]
    assert len(set(places)) == 3005 and len({s for s, _ in places}) == 3
    assert packing.pack(pieces.limit(0)).count() == 0
    with pytest.raises(ValueError, match="lengths"):
        packing.pack(pieces, capacity=1)
