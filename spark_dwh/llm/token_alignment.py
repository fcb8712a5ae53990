"""Which tokens of two tokenizers cover the same bytes, in each text and over the whole corpus.

Tokenizer A is a byte-level BPE file, tokenizer B a SentencePiece file.  Both spell a text as
the same bytes, so a token is a byte range, and merging the sorted ends of both sides gives
every overlap: each distinct end closes one pair of overlapping tokens, and an end that both
sides share closes a group.

The merge is cut into pieces of equal work, however long single texts are: on each diagonal of
the merge (so many ends taken from A and B together) a binary search finds how many came from A.
Pieces are merged on their own; tokens and groups that cross a cut are joined by looking at the
neighbouring end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from spark_dwh.llm.byte_bpe import SPLIT_PATTERN, WordIds, token_bytes
from spark_dwh.llm.tables import stored
from spark_dwh.llm.words import slices, text_buffer
from spark_dwh.session import ship_package

PIECE = 1 << 16  # ends merged at a time
BLANK = "▁"  # how pieces write a space
LOOKUP_ROWS = 2_000_000  # pairs broadcast at a time, some 100 MB in each executor

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("groups string, links array<struct<a:int,b:int,times:int>>, "
           + ", ".join(f"{c} long" for c in COUNTS))


def read_byte_level(path: str) -> str:
    """A byte-level BPE file of the ``tokenizers`` library, with its split pattern spelled out."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def read_pieces(path: str) -> bytes:
    with open(path, "rb") as model:
        return model.read()


class PieceIds(dict):
    """Ids, as bytes of int32, of every word met so far together with the blanks before it, less the first.

    No piece holds a blank after another character, so no merge reaches over the start of a run
    of blanks, and the parts of a text between such starts can be encoded alone.
    """

    LIMIT = 400_000  # words kept, of at most ``LONGEST`` characters
    LONGEST = 60
    PART = re.compile(" ( *[^ ]*)")

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(BLANK, " ").encode()
                      for i, name in enumerate(names)]
        self.whole = BLANK not in names or any(BLANK in name.lstrip(BLANK) for name in names)

    def ids(self, text: str) -> bytes:
        return array("i", self.model.encode(text)).tobytes()

    def __missing__(self, part: str) -> bytes:
        # The model puts the first blank before every text itself, but not before an empty one.
        ids = self.ids(part) if part else array("i", [self.model.piece_to_id(BLANK)]).tobytes()
        if len(part) <= self.LONGEST:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.whole:
            return self.ids(text)
        if len(self) > self.LIMIT:
            self.clear()
        alone = "  " not in text and text[0] != " " != text[-1]
        return b"".join(map(self.__getitem__, text.split(" ") if alone else self.PART.findall(" " + text)))


@lru_cache(maxsize=1)
def _tokenizers(a: str, b: bytes) -> tuple[WordIds, list[bytes], PieceIds]:
    return WordIds(a), token_bytes(a), PieceIds(b)


def cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` come before each cut of their merge; equal ends are taken from ``a`` first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (searching := np.flatnonzero(low < high)).size:
        middle = (low[searching] + high[searching]) // 2
        before = a[middle] <= b[diagonal[searching] - middle - 1]
        low[searching[before]] = middle[before] + 1
        high[searching[~before]] = middle[~before]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of each overlapping pair of tokens, and whether the pair closes a group.

    ``a`` and ``b`` are rising byte ends of tokens that cover the same bytes.
    """
    for (i, stop_i), (j, stop_j) in zip(*map(pairwise, cuts(a, b, piece))):
        # The token of the other side that an end lies in may end behind the cut: it is the next one then.
        mine_a = np.arange(i, stop_i)
        other_b = j + np.searchsorted(b[j:stop_j], a[i:stop_i])
        closing = b[other_b] == a[i:stop_i]
        # An equal end of ``a`` has emitted the pair already, perhaps as the last one before the cut.
        first = max(i - 1, 0)
        other_a = first + np.searchsorted(a[first:stop_i], b[j:stop_j])
        fresh = a[np.minimum(other_a, len(a) - 1)] != b[j:stop_j]
        yield (np.concatenate([mine_a, other_a[fresh]]), np.concatenate([other_b, np.arange(j, stop_j)[fresh]]),
               np.concatenate([closing, np.zeros(int(fresh.sum()), bool)]))


def _ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts, and the bounds of each text among them."""
    return np.frombuffer(b"".join(encoded), np.int32), np.cumsum([0, *map(len, encoded)]) // 4


@lru_cache(maxsize=1)
def _shown(size: int) -> list[str]:
    """Every id followed by each sign of a group list."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(size)]


def _listed(ids: tuple[np.ndarray, np.ndarray], closing: tuple[np.ndarray, np.ndarray], bounds: np.ndarray, size: int) -> list[str]:
    """``a1,a2|b1;a3|b2`` for each text; ``closing`` are the last tokens of all groups on both sides."""
    ends = [np.append(0, np.sort(places) + 1) for places in closing]
    codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    for side in (0, 1):
        sign = np.zeros(len(ids[side]), np.int64)
        sign[ends[side][1:] - 1] = side + 1
        # Before a token stand those of its own side, and the other side's of all groups before (a) or up to its own (b).
        others = np.repeat(ends[1 - side][side:len(ends[0]) - 1 + side], np.diff(ends[side]))
        codes[np.arange(len(sign)) + others] = sign * size + ids[side]
    shown = _shown(size)
    return ["".join(map(shown.__getitem__, codes[i:j].tolist()))[:-1] for i, j in pairwise(bounds.tolist())]


def align_texts(texts: list[str | None], a: str, b: bytes) -> list[pa.Array]:
    """Columns ``ALIGNED`` for some texts."""
    words, bytes_a, pieces = _tokenizers(a, b)
    both = []
    for text in texts:
        found = (words.encode(" " + text), pieces.encode(text)) if text else (b"", b"")
        spelled = [b"".join(map(table.__getitem__, memoryview(ids).cast("i"))) for table, ids in
                   zip((bytes_a, pieces.bytes), found)]
        both.append(found if text and spelled[0] == spelled[1] == (" " + text).encode() else (b"", b""))
    ids_a, bounds_a = _ids([x for x, _ in both])
    ids_b, bounds_b = _ids([x for _, x in both])
    ends_a = np.cumsum(np.array([len(x) for x in bytes_a])[ids_a])
    ends_b = np.cumsum(np.array([len(x) for x in pieces.bytes])[ids_b])
    found = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*overlaps(ends_a, ends_b))] or [
        np.zeros(0, np.int64)] * 3
    place_a, place_b, closing = found[0], found[1], found[2].astype(bool)

    # Texts follow each other on one line of bytes; where one stops, both sides end, so no pair spans two.
    row = np.searchsorted(bounds_a, place_a, "right") - 1
    groups = np.bincount(row[closing], minlength=len(texts))
    size_a, size_b = len(bytes_a), len(pieces.bytes)
    listed = _listed((ids_a, ids_b), (place_a[closing], place_b[closing]), bounds_a + bounds_b, max(size_a, size_b))
    pairs, times = np.unique((row * size_a + ids_a[place_a]) * size_b + ids_b[place_b], return_counts=True)
    linked = pa.StructArray.from_arrays([pa.array((pairs // size_b % size_a).astype(np.int32)),
                                         pa.array((pairs % size_b).astype(np.int32)), pa.array(times.astype(np.int32))],
                                        ["a", "b", "times"])
    first = np.searchsorted(pairs, np.arange(len(texts) + 1) * size_a * size_b)
    return [pa.array(listed, pa.string()),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), linked),
            *[pa.array(x.astype(np.int64)) for x in (np.diff(bounds_a), np.diff(bounds_b), groups,
                                                     np.bincount(row, minlength=len(texts)))]]


def align(docs: DataFrame, a: str, b: bytes, column: str = "text") -> DataFrame:
    """Replace ``column`` by the alignment of its tokens under ``a`` and ``b`` (``read_byte_level``, ``read_pieces``).

    Each whole text is encoded behind one space, without special tokens.  ``groups`` lists the
    ids between neighbouring common ends, as ``a1,a2|b1;a3|b2``; ``links`` the distinct id pairs
    that overlap and how often; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlaps.
    Null and empty texts, and those that either tokenizer does not spell back exactly, have
    none.  Columns named like the new ones are replaced, all others kept.
    """
    ship_package(docs.sparkSession)
    made = ["groups", "links", *COUNTS]
    kept = [c for c in docs.columns if c not in (column, *made)]
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in slices(text_buffer(batch.column(column))[0]):
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept],
                                                  *align_texts(part.column(column).to_pylist(), *shared.value)], [*kept, *made])

    schema = docs.select(*[f"`{c}`" for c in kept]).schema
    for field in docs.sparkSession.createDataFrame([], ALIGNED).schema:
        schema = schema.add(field)
    return docs.select(*[f"`{c}`" for c in [*kept, column]]).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: how many rows hold each id pair linked, and whether no other b is linked with a more often."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best`` (links that are the best of their a id) and ``count_sum`` (documents over all links).

    The counts of all pairs are looked up in parts of about LOOKUP_ROWS pairs, each broadcast by
    itself, so the far larger links are never shuffled and a pair that most documents hold costs
    no more than others.  The number of parts follows the pairs in use, which the vocabularies
    bound whatever the size of the corpus.  Rows without links get zeros.
    """
    made = ["n_best", "count_sum"]
    kept = [c for c in aligned.columns if c not in ("links", *made)]
    rows = stored(aligned.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), "links",
                                 F.monotonically_increasing_id().alias("id")), "links")
    counts = stored(link_counts(rows), "link-counts")
    parts = 1 + counts.count() // LOOKUP_ROWS
    sums = None
    for part in range(parts):
        some = F.broadcast(counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part))
        found = rows.select("id", F.inline("links")).join(some, ["a", "b"]).groupBy("id").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
        sums = found if sums is None else sums.union(found)
    sums = sums.groupBy("id").agg(*[F.sum(c).alias(c) for c in made])
    return rows.select("id", "row").join(sums, "id", "left").select(
        "row.*", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in made])
