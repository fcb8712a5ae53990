"""Toxicity scores by logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text's features are its words, pairs of neighbouring words and pairs with one word between
(skip-grams), hashed into a fixed table.  Each feature has its own learning rate, and the L1
penalty leaves only features that earn their weight, so the model is small enough to send to
every task.  Training reads a bounded sample in one task; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.tables import stored
from spark_dwh.llm.words import ALPHANUMERIC, Words, hashed_words, mix
from spark_dwh.session import ship_package

TABLE = 1 << 20
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 20.0, 0.1, 12


def features(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature index and row of every n-gram, not yet counted; index 0 is the constant."""
    row = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    found, rows = [part.hashes], [row]
    for gap in (1, 2):
        left, right = part.hashes[:-gap], part.hashes[gap:]
        same = row[:-gap] == row[gap:]
        found.append(mix(left * np.uint64(2 * gap + 1) + mix(right))[same])
        rows.append(row[gap:][same])
    index = (np.concatenate(found) % np.uint64(TABLE - 1)).astype(np.int64) + 1
    return index, np.concatenate(rows)


def counted(index: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, index) pairs, by row, and their damped counts."""
    pair, count = np.unique(row * TABLE + index, return_counts=True)
    return pair // TABLE, pair % TABLE, np.log2(1.0 + count)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights from (feature indexes, values, label) rows; zero for features that are not needed."""
    z, n = np.zeros(TABLE), np.zeros(TABLE)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        w = (np.sign(z[i]) * L1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        return np.where(np.abs(z[i]) <= L1, 0.0, w)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            i, x, label = rows[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(slice(None))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for part in hashed_words(batch.column("text"), lower=True, in_word=ALPHANUMERIC):
            row, index, value = counted(*features(part))
            for i, (a, b) in enumerate(zip(*(np.searchsorted(row, np.arange(len(part.bounds) - 1), side)
                                             for side in ("left", "right")))):
                rows.append((np.append(index[a:b], 0), np.append(value[a:b], 1.0), labels[part.row + i]))
    w = train(rows)
    kept = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(w[kept])], ["feature", "weight"])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> dict[str, np.ndarray]:
    """Non-zero weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Copies of a text with one label count once.  Of more than ``most_rows`` different texts, those
    with the smallest hashes are used; they are picked by hash, so no other text is moved.
    Rows without an id or a label are ignored; without rows, every score is one half.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    chosen = stored(texts.select("doc_id", "hash").join(labels.where("label is not null").select("doc_id", F.col("label").cast("int")), "doc_id")
                    .groupBy("hash", "label").agg(F.min("doc_id").alias("doc_id")).orderBy("hash", "label").limit(most_rows), "sample")
    sample = (texts.join(F.broadcast(chosen), ["doc_id", "hash"]).groupBy("hash", "label").agg(F.min("text").alias("text"))
              .orderBy("hash", "label").select("text", "label").coalesce(1))
    model = sample.mapInArrow(_fit, "feature long, weight double").toPandas()
    return {"feature": model["feature"].to_numpy(), "weight": model["weight"].to_numpy()}


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, in place of ``text``; a null text counts as an empty one.

    All other columns are kept, except one named score.  An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.zeros(TABLE)
        w[shared.value["feature"]] = shared.value["weight"]
        for batch in batches:
            scores = np.full(len(batch), w[0])
            for part in hashed_words(batch.column("text"), lower=True, in_word=ALPHANUMERIC):
                index, row = features(part)
                needed = w[index] != 0
                row, index, value = counted(index[needed], row[needed])
                scores[part.row:part.row + len(part.bounds) - 1] += np.bincount(row, w[index] * value, len(part.bounds) - 1)
            result = pa.array(1 / (1 + np.exp(-np.clip(scores, -700, 700))))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], result], [*kept, "score"])

    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("score", "double")
    return docs.select(*[f"`{c}`" for c in [*kept, "text"]]).mapInArrow(run, schema)
