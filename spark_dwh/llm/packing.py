"""Packing documents into as few training sequences of fixed length as possible.

Texts become token ids, each followed by an end id, and only texts longer than a sequence are
cut.  Lengths are whole numbers up to the capacity, so the corpus is known by how many pieces it
has of each length: a table that does not grow with the data.  From that table the sequences are
planned.  At most two pieces above a third of the capacity share a sequence, so these are
matched first: the longest with the longest that still fits.  Shorter pieces then go, longest
first, where they leave the smallest gap.  The plan says which run of equally long pieces goes
where, and every piece finds its place by its number in the order of lengths.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from spark_dwh.llm.byte_bpe import byte_characters
from spark_dwh.llm.words import slices, text_buffer
from spark_dwh.operators.keys import assign_keys
from spark_dwh.session import ship_package

CAPACITY = 2048


class SpacelessIds(dict):
    """Ids, as bytes of int32, of every word met so far, for tokenizers that drop white space.

    White space parts words before anything else happens to them, so each can be encoded alone,
    and a text's ids are those of its words.
    """

    LIMIT = 1_000_000  # words and parts kept; some 200 MB
    LONGEST = 60  # characters of a kept word

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = dict(enumerate(byte_characters()))
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            shown = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.characters)
            ids = array("i", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
            if len(part) <= self.LONGEST:
                self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self.part(word.lower())
        elif any(token in word for token in self.special):
            ids = array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            plain = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
            ids = b"".join(map(self.part, self.pattern.findall(plain)))
        if len(word) <= self.LONGEST:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.parts) > self.LIMIT:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> SpacelessIds:
    return SpacelessIds(definition)


def read_tokenizer(path: str) -> str:
    """Definition of a word BPE that lower-cases, splits by a pattern and drops white space."""
    return Tokenizer.from_file(path).to_str()


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end: int = 0, column: str = "text") -> DataFrame:
    """Replace ``column`` by token ids ending in ``end``, one row per piece of at most ``capacity`` ids.

    ``piece`` numbers a row's pieces from 0, ``start`` counts the ids before a piece, ``length``
    those in it, ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.  A null
    or empty text is one piece that holds the end id.  Columns named like the new ones are
    replaced, all others repeated on every piece.  An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    made = docs.sparkSession.createDataFrame([], "piece int, start long, length long, ids_crc32 long, ids array<int>").schema
    kept = [c for c in docs.columns if c != column and c not in made.names]
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    last, width = array("i", [end]).tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in batches:
            for row, stop in slices(text_buffer(batch.column(column))[0]):
                part = batch.slice(row, stop - row)
                found = [(i, at, ids[at:at + width]) for i, text in enumerate(part.column(column).to_pylist())
                         for ids in [words.encode(text or "") + last] for at in range(0, len(ids), width)]
                rows, starts, ids = zip(*found)
                starts, lengths = np.array(starts) // 4, np.array([len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c).take(pa.array(rows)) for c in kept],
                     pa.array((starts // capacity).astype(np.int32)), pa.array(starts), pa.array(lengths),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()),
                                              pa.array(np.frombuffer(b"".join(ids), np.int32)))], [*kept, *made.names])

    schema = docs.select(*[f"`{c}`" for c in kept]).schema
    for field in made:
        schema = schema.add(field)
    return docs.select(*[f"`{c}`" for c in [*kept, column]]).mapInArrow(run, schema)


class Placed(NamedTuple):
    """From piece ``number`` on, ``each`` pieces of ``length`` go into every sequence from ``sequence`` on, behind ``offset``."""

    number: int
    length: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Placed]:
    """Places for ``counts[length]`` pieces of each length, numbered from 0 in ascending order of length."""
    lengths = sorted(length for length, n in counts.items() if n)
    ends = dict(zip(lengths, np.cumsum([counts[length] for length in lengths]).tolist()))
    left = dict(counts)
    placed, gaps, opened = [], [], 0  # gaps: (free ids, first sequence, sequences), by free ids

    def put(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        placed.append(Placed(ends[length] - left[length], length, each, sequence, offset))
        left[length] -= n

    def free(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            insort(gaps, (gap, sequence, n))

    large = [length for length in lengths if 3 * length > capacity]
    while large:
        length = large[-1]
        partner = bisect_left(large, capacity - length + 1) - 1  # the longest that fits beside it
        if partner >= 0 and large[partner] == length and left[length] == 1:
            partner -= 1
        other = large[partner] if partner >= 0 else 0
        n = left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length]
        put(length, n, 1, opened, 0)
        if other:
            put(other, n, 1, opened, length)
        free(capacity - length - other, opened, n)
        opened += n
        large = [x for x in large if left[x]] if not left[length] or other and not left[other] else large

    for length in reversed([length for length in lengths if 3 * length <= capacity]):
        while left[length]:
            tightest = bisect_left(gaps, (length,))
            if tightest < len(gaps):
                gap, sequence, n = gaps.pop(tightest)
            else:
                gap, sequence, n = capacity, opened, -(-left[length] // (capacity // length))
                opened += n
            each = gap // length
            full, rest = divmod(min(left[length], n * each), each)
            put(length, full * each + rest, each, sequence, capacity - gap)
            free(gap - each * length, sequence, full)
            if rest:
                free(gap - rest * length, sequence + full, 1)
            free(gap, sequence + full + bool(rest), n - full - bool(rest))
    return sorted(placed)


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: list[str] | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity`` ids.

    Each row has a ``length`` from 1 to ``capacity``.  Equally long rows take their places in
    ``order``, by default that of all other columns, so reruns agree.  Only the counts per length
    reach the driver, at most ``capacity`` numbers.  Columns named like the new ones are replaced.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    others = [c for c in (order or pieces.columns) if c != "length"]
    numbered = assign_keys(pieces, "offset", ["length", *[F.col(f"`{c}`") for c in others]], start=0)
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    shared = pieces.sparkSession.sparkContext.broadcast(np.array(plan(counts, capacity), np.int64).reshape(-1, 5))

    @pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series) -> pd.DataFrame:
        first, length, each, sequence, offset = shared.value[
            np.searchsorted(shared.value[:, 0], number.to_numpy(), "right") - 1].T
        before = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + before // each, "offset": offset + before % each * length})

    return numbered.withColumn("place", place("offset")).select(*[f"`{c}`" for c in pieces.columns], "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the ids of each sequence's pieces in order, ready for training."""
    return packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"))
