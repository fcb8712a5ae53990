"""Ids against the tiktoken library, and exact round trips."""

import os
import random

import pytest
import tiktoken

from spark_dwh.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def definition(ranks):
    return byte_bpe.tokenizer_definition(ranks)


@pytest.fixture(scope="module")
def own(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rnd = random.Random(2)
    pieces = ["a", "Word", "don't", "WE'LL", "12", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\u0085", "　", ".", "é", "日本",
              "\U0001F468‍\U0001F469", "<|endoftext|>", "\x00", "_", "²"]
    return ["", " ", "   ", "x" * 5000, " " * 3000, "a\n  b", "a  \nb ", *("".join(rnd.choices(pieces, k=12)) for _ in range(4000))]


def test_ids_equal_tiktoken(definition, own):
    words = byte_bpe.WordIds(definition)
    for text in odd_texts():
        assert memoryview(words.encode(text)).cast("i").tolist() == own.encode_ordinary(text), repr(text)


def test_round_trip_offsets_and_odd_rows(spark, definition, own):
    texts = [*odd_texts()[:300], None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(docs, definition, offsets=True)
    for r in encoded.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == own.encode_ordinary(text)
        assert r.starts == own.decode_with_offsets(r.ids)[1]
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in byte_bpe.decode(encoded, definition).collect())
    assert byte_bpe.encode(docs.limit(0), definition).count() == 0
