"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

A rank file lists each token's bytes (base64) and its rank, which is also its id.  The library
wants printable characters and merge rules instead, so every byte is mapped to one character,
and a token's merge rule is the pair of parts that lower ranks leave of it.  The finished
definition is built once and sent to the tasks; they read no file.

Most words recur, so each task process keeps the ids of the words it has met and asks the
library only for new ones.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from spark_dwh.llm.words import slices, text_buffer
from spark_dwh.session import ship_package

#: Words with their leading blank, numbers, other signs, and white space, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte; others are numbered from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _last_merge(token: bytes, rank: int, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
        i = min(range(len(pairs)), key=pairs.__getitem__)
        if pairs[i] >= rank:
            raise ValueError(f"no merges lead to token {rank}")
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_definition(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """The ranks as a tokenizer without special tokens, in the library's JSON format."""
    chars = byte_characters()
    shown = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [_last_merge(token, rank, ranks) for token, rank in sorted(ranks.items(), key=lambda x: x[1])
              if len(token) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()},
                                     merges=[(shown[a], shown[b]) for a, b in merges]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def token_bytes(definition: str) -> list[bytes]:
    """Bytes of every id, found by reversing the byte characters."""
    bytes_of = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(bytes_of[c] for c in token)
    return table


class WordIds(dict):
    """Ids, as bytes of int32, of " " + word for every word met so far.

    The split pattern never joins a blank to what stands before it, so a text can be cut at its
    blanks and each part split alone.  Only runs of white space that hold a blank other than
    their last character need the text as a whole.
    """

    LIMIT = 400_000  # words kept; some 80 MB
    WHOLE = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, definition: str):
        super().__init__()
        self.model = Tokenizer.from_str(definition).model
        self.pattern = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.characters = dict(enumerate(byte_characters()))
        self.parts: dict[str, bytes] = {}

    def split(self, text: str) -> bytes:
        found = []
        for part in self.pattern.findall(text):
            ids = self.parts.get(part)
            if ids is None:
                shown = part.encode().decode("latin-1").translate(self.characters)
                ids = self.parts[part] = array("i", [t.id for t in self.model.tokenize(shown)]).tobytes()
            found.append(ids)
        return b"".join(found)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.split(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.parts) > self.LIMIT:
            self.clear()
            self.parts.clear()
        if self.WHOLE.search(text):
            return self.split(text)
        first, blank, rest = text.partition(" ")
        return self.split(first) + b"".join(map(self.__getitem__, rest.split(" "))) if blank else self.split(first)


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def _starts(text: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Code point at which each token starts."""
    first = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    ends = np.cumsum(lengths[ids])
    return (np.cumsum(first)[ends - lengths[ids]] - 1).astype(np.int32)


def encode(docs: DataFrame, definition: str, column: str = "text", offsets: bool = False) -> DataFrame:
    """Replace ``column`` by ``ids`` array<int>; whole texts, null as an empty one.

    With ``offsets``, ``starts`` holds the code point at which each token starts; tokens that
    share a character's bytes share its start.  Other columns are kept as they are, except that
    columns named ids or starts are replaced.  An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    made = ["ids", "starts"] if offsets else ["ids"]
    kept = [c for c in docs.columns if c not in (column, *made)]
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        lengths = np.array([len(t) for t in token_bytes(shared.value)]) if offsets else None
        for batch in batches:
            for row, stop in slices(text_buffer(batch.column(column))[0]):
                texts = [t or "" for t in batch.column(column).slice(row, stop - row).to_pylist()]
                ids = [words.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = [pa.array(np.frombuffer(b"".join(ids), np.int32))]
                if offsets:
                    lists.append(pa.array(np.concatenate([_starts(t, np.frombuffer(i, np.int32), lengths)
                                                          if i else np.zeros(0, np.int32) for t, i in zip(texts, ids)])))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(row, stop - row) for c in kept],
                     *[pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x) for x in lists]], [*kept, *made])

    schema = docs.select(*[f"`{c}`" for c in kept]).schema
    for c in made:
        schema = schema.add(c, ArrayType(IntegerType()))
    return docs.select(*[f"`{c}`" for c in [*kept, column]]).mapInArrow(run, schema)


def decode(encoded: DataFrame, definition: str, column: str = "decoded") -> DataFrame:
    """Replace ``ids`` by the bytes that they stand for, as binary ``column``; null ids give null.

    A character split over several tokens is whole again once their bytes are joined; cast the
    column to string to read it.  An id outside the vocabulary is an error.
    """
    ship_package(encoded.sparkSession)
    kept = [c for c in encoded.columns if c not in ("ids", column)]
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            joined = [None if ids is None else b"".join(map(table.__getitem__, ids))
                      for ids in (x.values.to_pylist() if x.is_valid else None for x in batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(joined, pa.binary())],
                                             [*kept, column])

    schema = encoded.select(*[f"`{c}`" for c in kept]).schema.add(column, "binary")
    return encoded.select(*[f"`{c}`" for c in [*kept, "ids"]]).mapInArrow(run, schema)


def checked_ids(docs: DataFrame, definition: str, column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of ``column``; raises if any text does not decode to itself."""
    with_hash = docs.drop("ids").withColumn("_hash", F.xxhash64(F.coalesce(column, F.lit("")).cast("binary")))
    encoded = encode(with_hash, definition, column).withColumn("_ids", F.col("ids"))
    same = F.xxhash64("_decoded") == F.col("_hash")
    return decode(encoded, definition, "_decoded").withColumn("ids", F.when(same, F.col("_ids")).otherwise(
        F.raise_error(F.lit("a text does not decode to itself")))).drop("_decoded", "_hash", "_ids")
