"""Exact top-k inner-product search by columnar branch and bound.

Vectors are packed into blocks that store one dimension after another.  For a block of queries
and a block of candidates, scores grow one group of dimensions at a time.  What the remaining
dimensions can still add is bounded by the product of the remaining norms, so candidates that
can no longer reach a query's k best are dropped and the survivors are compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.llm.tables import stored
from spark_dwh.session import ship_package

GROUP = 16  # dimensions added between two looks at the bounds


def _pack(size: int):
    """Blocks of up to ``size`` vectors of equal width, dimension by dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(width))
            columns = np.ascontiguousarray(np.array(vectors, np.int64).T)
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                                               pa.array([columns.tobytes()])], ["width", "ids", "columns"])
        for batch in batches:
            for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
                row = vector.values.to_numpy(zero_copy_only=False)
                waiting.setdefault(len(row), []).append((i, row))
                if len(waiting[len(row)]) == size:
                    yield block(len(row))
        for width in list(waiting):
            yield block(width)
    return run


def best_in_block(queries: np.ndarray, columns: np.ndarray, own: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query row, candidate rows, scores) of each query's ``k`` best, ties to smaller ids.

    Both sides are (dimensions, rows); a query is never its own candidate.
    """
    width = len(columns)
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(columns).max(initial=0)) * max(1, width)
    kind = np.float64 if largest < 1 << 53 else np.int64  # float sums are exact up to there
    queries, columns = queries.astype(kind), columns.astype(kind)
    edges = [*range(0, width, GROUP), width]

    def remaining(x: np.ndarray) -> np.ndarray:
        groups = [(x[a:b].astype(float) ** 2).sum(axis=0) for a, b in zip(edges, edges[1:])]
        return np.sqrt(np.cumsum([np.zeros(x.shape[1]), *groups[::-1]], axis=0)[::-1]) * (1 + 1e-9)
    query_rest, rest = remaining(queries), remaining(columns)
    first = queries[:edges[1]].T @ columns[:edges[1]] if width else np.zeros((queries.shape[1], columns.shape[1]))
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != own[q])
        score = first[q, alive]
        for g in range(1, len(edges) - 1):
            if len(alive) > k:
                slack = query_rest[g, q] * rest[g, alive]
                reach = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= reach
                alive, score = alive[keep], score[keep]
            part = slice(edges[g], edges[g + 1])
            score = score + queries[part, q] @ columns[part, alive]
        top = np.lexsort((ids[alive], -score))[:k]
        yield q, alive[top], score[top]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                width = pair["width"]
                if width != pair["q_width"]:
                    continue
                own, ids = np.frombuffer(pair["q_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
                found = list(best_in_block(np.frombuffer(pair["q_columns"], np.int64).reshape(width, len(own)),
                                           np.frombuffer(pair["columns"], np.int64).reshape(width, len(ids)), own, ids, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(own, [len(rows) for _, rows, _ in found])),
                    pa.array(ids[np.concatenate([rows for _, rows, _ in found])]),
                    pa.array(np.concatenate([scores for _, _, scores in found]).astype(np.int64))],
                    ["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = 512, block: int = 8192) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` largest inner products of each query, ties to smaller ids.

    Both tables have (id long, vector array<long>).  Vectors that are null or hold a null take no
    part, nor do rows without an id; vectors meet only others of their width.  Every candidate
    with the query's own id is left out; repeated candidates count each.
    """
    ship_package(queries.sparkSession)
    packed = [stored(t.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
                     .select("id", "vector").mapInArrow(_pack(size), "width int, ids binary, columns binary"), "blocks")
              for t, size in ((queries, query_block), (candidates, block))]
    pairs = packed[1].crossJoin(packed[0].toDF("q_width", "q_ids", "q_columns"))  # blocks, not rows
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
