"""Token counts under a unigram vocabulary, by dynamic programming over a shared trie.

The distinct words of a batch are visited in sorted order, which walks their trie depth first:
the best score and token count of every prefix stay on a stack, so a prefix that many words
share is computed once.  Each word's terminal count is kept by the task process, and a
document's count is the sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spark_dwh.llm.words import slices, text_buffer
from spark_dwh.session import ship_package

WORD_START = "▁"


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log probabilities by Zipf's law from their order."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(pieces)}


class WordCounts(dict):
    """Tokens of each word met so far; characters outside the vocabulary count one token per byte."""

    LIMIT = 500_000  # words kept

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10

    def add(self, words: set[str]) -> None:
        if len(self) > self.LIMIT:
            self.clear()
        before, best = "", [(0.0, 0)]
        for word in sorted(WORD_START + w for w in words - self.keys()):
            del best[len(commonprefix((before, word))) + 1:]
            for end in range(len(best), len(word) + 1):
                score, count = best[end - 1]
                size = len(word[end - 1].encode())
                top = (score + self.unknown * size, -count - size)
                for start in range(max(0, end - self.longest), end):
                    piece = self.pieces.get(word[start:end])
                    if piece is not None:
                        score, count = best[start]
                        if (score + piece, -count - 1) > top:
                            top = (score + piece, -count - 1)
                best.append((top[0], -top[1]))
            self[word[1:]] = best[-1][1]
            before = word


@lru_cache(maxsize=1)
def _word_counts(pieces: tuple[tuple[str, float], ...]) -> WordCounts:
    return WordCounts(dict(pieces))


def count_tokens(docs: DataFrame, pieces: dict[str, float], column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` in place of ``column``: tokens of the most likely segmentation of each word.

    Words are separated by white space, which is not counted.  A null or empty text has 0; other
    columns are kept, except one named n_tokens.  An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (column, "n_tokens")]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(shared.value)
        for batch in batches:
            found = []
            for row, stop in slices(text_buffer(batch.column(column))[0]):
                words = [(t or "").split() for t in batch.column(column).slice(row, stop - row).to_pylist()]
                counts.add(set(chain.from_iterable(words)))
                found += [sum(map(counts.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(found, pa.int64())],
                                             [*kept, "n_tokens"])

    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("n_tokens", "long")
    return docs.select(*[f"`{c}`" for c in [*kept, column]]).mapInArrow(run, schema)
