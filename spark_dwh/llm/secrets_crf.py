"""Secrets in text: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns find assignments, access keys and long hexadecimal strings.  Their matches in a
bounded sample teach a conditional random field to tag tokens as begin of a secret, inside or
outside, from their shape, their neighbours and features of the whole text.  Every token of a
text is tagged.  What a token adds to the scores of its own tag and of its neighbours' tags is
kept per different token, and the best tags of many texts are found side by side.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import accumulate, count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.words import slices, text_buffer
from spark_dwh.session import ship_package

#: Kind -> pattern, group that holds the secret, least length of that group.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*PATTERNS, "crf"]
SPANS = "array<struct<start:int,end:int,kind:string>>"

LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+|[^\s\w]")
REACH = 40  # characters on either side of a place that training learns from
PLAIN_SHARE = 16  # one text in so many also teaches from an arbitrary place
DIGITS = "0123456789"
SLICE_BYTES = 1 << 21  # of text tagged at a time
OUTSIDE, BEGIN, INSIDE = range(3)
TABLE = 1 << 12


class Chain(NamedTuple):
    spans: list[tuple[int, int]]
    features: list[np.ndarray]


def base_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """Pattern matches (start, end, kind) with the place of the secret itself, by start, then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind, m.start(group), m.end(group)))
    return [(start, end, kind, a, b) for start, _, end, kind, a, b in sorted(found)]


def _shape(token: str) -> tuple[int, ...]:
    """Length, digits, capitals, small letters, hexadecimal or not, variety and signs, in coarse steps."""
    size, letters, low = len(token), token.isalpha(), token.lower()
    digits = 0 if letters else sum(map(token.count, DIGITS))
    return (min(size // 4, 10), 4 * digits // size, token != low, token != token.upper(), not low.strip("0123456789abcdef"),
            len(set(token)) * 4 // size, not letters and any(c in token for c in "+/_=-"))


def _index(names: list[str]) -> list[int]:
    return [crc32(x.encode()) % TABLE for x in names]


@lru_cache(maxsize=None)  # there are a few thousand shapes
def _shape_features(shape: tuple[int, ...]) -> tuple[list[int], int, int]:
    """Feature indexes that a shape gives to the token itself, to the one after it and to the one before it."""
    names = ("length", "digits", "upper", "lower", "hex", "kinds", "sign")
    return _index([*(f"{name} {int(value)}" for name, value in zip(names, shape)), "any"]), *_index(
        [f"before length {shape[0]}", f"after length {shape[0]}"])


BEFORE, AFTER = crc32(b"before word "), crc32(b"after word ")


def _word_features(token: str) -> tuple[int, int]:
    """Feature indexes that a token's letters give to the token after it and to the one before it."""
    word = token.lower().encode() if len(token) < 12 else b"long token"
    return crc32(word, BEFORE) % TABLE, crc32(word, AFTER) % TABLE


def _whole(text: str) -> list[int]:
    """Feature indexes that a text gives to all its tokens."""
    return _index([f"file signs {min(9, 100 * sum(map(text.count, '{}=;')) // len(text))}", f"file lines {text.count(chr(10)) > 5}"])


def chains(text: str) -> Iterator[Chain]:
    """Token chains to learn from: around long tokens with a digit, and in some texts around any place."""
    places = [m.span() for m in LONG.finditer(text)]
    if text and crc32(text.encode()) % PLAIN_SHARE == 0:
        places.append((crc32(text.encode()) // PLAIN_SHARE % len(text),) * 2)
    windows: list[list[int]] = []
    for start, end in sorted(places):
        a, b = max(0, start - REACH), end + REACH
        if windows and a <= windows[-1][1]:
            windows[-1][1] = max(b, windows[-1][1])
        else:
            windows.append([a, b])
    for a, b in windows:
        tokens = list(TOKEN.finditer(text, a, min(b, len(text))))
        if not tokens:
            continue
        own, behind, ahead = zip(*(_shape_features(_shape(t[0])) for t in tokens))
        word_behind, word_ahead = zip(*(_word_features(t[0]) for t in tokens))
        whole = _whole(text)
        features = [[*f, *whole] for f in own]
        for i in range(1, len(tokens)):
            features[i] += [behind[i - 1], word_behind[i - 1]]
            features[i - 1] += [ahead[i], word_ahead[i]]
        yield Chain([t.span() for t in tokens], [np.array(f) for f in features])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Field:
    """Weights of a linear-chain conditional random field over the three tags."""

    def __init__(self) -> None:
        self.tokens, self.steps = np.zeros((TABLE, 3)), np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -1e4  # a secret starts with its begin

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        scores = np.array([self.tokens[f].sum(axis=0) for f in features])
        scores[0, INSIDE] -= 1e4
        return scores

    def train(self, rows: list[tuple[list[np.ndarray], list[int]]], epochs: int = 6, rate: float = 0.3) -> Field:
        """Stochastic gradient ascent on the likelihood, with a rate per weight."""
        seen, seen_steps = np.full((TABLE, 3), 1e-6), np.full((3, 3), 1e-6)
        order = np.random.default_rng(0)
        for _ in range(epochs):
            for k in order.permutation(len(rows)):
                features, tags = rows[k]
                scores, n = self.scores(features), len(tags)
                ahead, back = scores.copy(), np.zeros((n, 3))
                for i in range(1, n):
                    ahead[i] += _log_sum(ahead[i - 1][:, None] + self.steps, 0)
                for i in range(n - 2, -1, -1):
                    back[i] = _log_sum(self.steps + scores[i + 1] + back[i + 1], 1)
                total = _log_sum(ahead[-1], 0)
                slope = -np.exp(ahead + back - total)
                slope[range(n), tags] += 1
                steps = np.zeros((3, 3))
                for i in range(1, n):
                    steps -= np.exp(ahead[i - 1][:, None] + self.steps + scores[i] + back[i] - total)
                    steps[tags[i - 1], tags[i]] += 1
                for f, g in zip(features, slope):
                    seen[f] += g * g
                    self.tokens[f] += rate * g / np.sqrt(seen[f])
                seen_steps += steps * steps
                self.steps += rate * steps / np.sqrt(seen_steps)
        return self

    def decode(self, features: list[np.ndarray]) -> list[int]:
        """Most likely tags of one chain."""
        return self.best_tags(self.scores(features), np.arange(len(features)) == 0).tolist()

    def best_tags(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Most likely tags of chains laid end to end, by the Viterbi algorithm; ``first`` marks where each begins.

        The tokens are cut into equally long runs.  All runs advance together, once for each tag
        before them, and are joined afterwards, so long chains take no longer than many short ones.
        """
        n = len(scores)
        length = max(1, int(n ** 0.5))
        runs = -(-n // length)
        reach = np.zeros((runs * length, 3, 3))  # a token's score by the tag before it and its own
        reach[:n] = np.where(first[:, None, None], 0, self.steps) + scores[:, None]
        reach = np.ascontiguousarray(reach.reshape(runs, length, 3, 3).transpose(1, 2, 3, 0))
        best, origin = reach[0], np.zeros((length, 3, 3, runs), np.int8)
        for i in range(1, length):
            via = [best[:, tag, None] + reach[i, tag] for tag in range(3)]
            origin[i] = np.where(via[1] > via[0], 1, 0)
            best = np.maximum(via[0], via[1])
            origin[i][via[2] > best] = 2
            best = np.maximum(best, via[2])
        total, entries = np.zeros(3), []
        for run in best.transpose(2, 0, 1):
            joined = total[:, None] + run
            entries.append(joined.argmax(axis=0))
            total = joined.max(axis=0)
        ends = list(accumulate(reversed(entries[1:]), lambda tag, entry: entry[tag], initial=total.argmax()))[::-1]
        before = np.array([entry[tag] for entry, tag in zip(entries, ends)])
        tags = np.empty((length, runs), np.int8)
        tags[-1] = ends
        for i in range(length - 1, 0, -1):
            tags[i - 1] = origin[i, before, tags[i], np.arange(runs)]
        return tags.T.ravel()[:n]


class Tagger:
    """Finds what a field holds for secrets in whole texts."""

    def __init__(self, field: Field):
        self.field = field

    def weights(self, tokens: Collection[str]) -> np.ndarray:
        """What each token adds to the tag scores of itself, of the token after it and of the one before it."""
        shapes: defaultdict[tuple[int, ...], int] = defaultdict(count().__next__)
        shape = [shapes[_shape(token)] for token in tokens]
        shaped = np.array([[self.field.tokens[np.atleast_1d(f)].sum(axis=0) for f in _shape_features(x)] for x in shapes])
        weights = shaped[shape]
        weights[:, 1:] += self.field.tokens[np.array(list(map(_word_features, tokens)))]
        return weights

    def secrets(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of the secrets in each text."""
        index: defaultdict[str, int] = defaultdict(count().__next__)  # numbers the different tokens
        counts, ids, whole = [], [], []
        for text in texts:
            found = np.fromiter(map(index.__getitem__, TOKEN.findall(text)), np.int32)
            counts.append(len(found))
            ids.append(found)
            whole.append(self.field.tokens[_whole(text)].sum(axis=0) if len(found) else np.zeros(3))
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not index:
            return spans
        token = np.concatenate(ids)
        weights = self.weights(index)
        ends = np.cumsum(counts)
        first = np.zeros(len(token) + 1, bool)
        first[ends - counts] = True
        first = first[:-1]
        scores = weights[token, 0] + np.repeat(whole, counts, axis=0)
        inner = np.flatnonzero(~first)
        scores[inner] += weights[token[inner - 1], 1]
        scores[inner - 1] += weights[token[inner], 2]
        scores[first, INSIDE] -= 1e4
        tags = self.field.best_tags(scores, first)
        for row in np.unique(np.searchsorted(ends, np.flatnonzero(tags != OUTSIDE), "right")):
            for tag, m in zip(tags[ends[row] - counts[row]:ends[row]].tolist(), TOKEN.finditer(texts[row])):
                if tag == INSIDE and spans[row]:
                    spans[row][-1] = spans[row][-1][0], m.end()
                elif tag != OUTSIDE:
                    spans[row].append(m.span())
        return spans


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, tags = [], []
        for text in batch.column("text").to_pylist():
            secrets = [(a, b) for *_, a, b in base_spans(text)]
            for chain in chains(text):
                inside = [next((s for s in secrets if a < s[1] and s[0] < b), None) for a, b in chain.spans]
                tags.append([OUTSIDE if s is None else INSIDE if i and inside[i - 1] == s else BEGIN for i, s in enumerate(inside)])
                features.append([f.tolist() for f in chain.features])
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.list_(pa.int32()))), pa.array(tags, pa.list_(pa.int32()))],
                                         ["features", "tags"])


def fit(docs: DataFrame, most_documents: int = 50_000, most_chains: int = 5_000) -> Field:
    """A field taught by the patterns' matches in about ``most_documents`` texts, chosen by their hash.

    At most ``most_chains`` different token chains are used.  Without any, nothing is tagged as a secret.
    """
    ship_package(docs.sparkSession)
    share = min(1.0, most_documents / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share)).where("text is not null")
    rows = (sample.select("text").mapInArrow(_examples, "features array<array<int>>, tags array<int>")
            .distinct().orderBy(F.xxhash64("features"), "tags").limit(most_chains).collect())
    return Field().train([([np.array(f) for f in r.features], r.tags) for r in rows])


def find(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``spans`` in place of ``text``: start, end (code points, end exclusive) and kind, in order.

    Spans of the field never overlap those of the patterns.  A null or empty text has none; other
    columns are kept, except one named spans.  An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "spans")]
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def spans(text: str, tagged: list[tuple[int, int]]) -> list[dict]:
        base = [(a, b, k) for a, b, k, *_ in base_spans(text)]
        found = base + [(a, b, "crf") for a, b in tagged if not any(a < y and x < b for x, y, _ in base)]
        return [{"start": a, "end": b, "kind": k} for a, b, k in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value)
        for batch in batches:
            for row, stop in slices(text_buffer(batch.column("text"))[0], SLICE_BYTES):
                part = batch.slice(row, stop - row)
                texts = [text or "" for text in part.column("text").to_pylist()]
                found = pa.array(map(spans, texts, tagger.secrets(texts)), kind)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], found], [*kept, "spans"])

    schema = docs.select(*[f"`{c}`" for c in kept], F.expr(f"cast(null as {SPANS})").alias("spans")).schema
    return docs.select(*[f"`{c}`" for c in [*kept, "text"]]).mapInArrow(run, schema)
