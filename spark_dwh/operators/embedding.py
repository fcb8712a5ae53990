"""Text encoders applied in Arrow batches inside the executors.

``embed_text`` runs any encoder over whole texts, ``batch_size`` texts per call, with
the encoder built once per task.  No sentence-embedding model ships with this
package, so the default is a deterministic hashed bag-of-words encoder: it exercises the
same job shape (and is fine for lexical similarity) but is not a semantic model.
Pass ``encoder_factory`` to use a real model.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.session import ship_package

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens, sublinear term counts, unit length."""

    def __init__(self, dim: int = 128, seed: int = 0):
        self.dim, self.seed = dim, seed

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            counts: dict[int, float] = {}
            for tok in _TOKEN.findall((t or "").lower()):
                h = xxhash.xxh64_intdigest(tok, seed=self.seed)
                j = h % self.dim
                counts[j] = counts.get(j, 0.0) + (1.0 if (h >> 63) & 1 else -1.0)
            for j, c in counts.items():
                out[i, j] = np.sign(c) * (1.0 + np.log(abs(c))) if c else 0.0
            n = np.linalg.norm(out[i])
            if n > 0:
                out[i] /= n
        return out.astype(np.float32)


def embed_text(df: DataFrame, text_col: str = "text", out: str = "embedding",
               encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]] = HashingEncoder,
               batch_size: int = 32) -> DataFrame:
    """One vector per whole text (no chunking), encoded ``batch_size`` texts at a time."""
    ship_package(df.sparkSession)

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder_factory()
        for texts in batches:
            vals = texts.tolist()
            vecs = []
            for i in range(0, len(vals), batch_size):
                vecs.extend(list(enc(vals[i:i + batch_size])))
            yield pd.Series([v.tolist() for v in vecs], dtype=object)

    return df.withColumn(out, encode(F.col(text_col)))
