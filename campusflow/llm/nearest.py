"""Exact nearest neighbours by largest inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one tile. In a tile,
vectors rounded to 8-bit integers give all products at once, with a bound on the rounding
error of each. Only pairs that may still be among a query's best are computed again from the
original vectors, in double precision. Heaps merge the best of all tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import ship_package

#: Vectors in a block at most, on average.
CANDIDATES, QUERIES = 8192, 1024


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _rounded(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, the step of each, and the sum of absolute values of each original."""
    step = np.abs(matrix).max(axis=1) / 127
    return np.rint(matrix / step[:, None]).astype(np.int8), step, np.abs(matrix).sum(axis=1)


def _first_copies(ids: np.ndarray, matrix: np.ndarray, count: int) -> np.ndarray:
    """Positions of the vectors, but of equal vectors only the `count` with the smallest ids."""
    rows = np.ascontiguousarray(matrix + 0.0).view(np.dtype((np.void, matrix.shape[1] * 8)))[:, 0]
    _, group = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.flatnonzero(np.r_[True, np.diff(group[order]) > 0])
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return order[place < count]


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
              k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and products of its k best candidates in this tile."""
    kept = _first_copies(ids, candidates, k + 1)
    ids, candidates = ids[kept], candidates[kept]
    small_q, step_q, sum_q = _rounded(queries)
    small_c, step_c, sum_c = _rounded(candidates)
    # Sums of up to 1040 products of 8-bit numbers are exact in 32-bit floats.
    exact = np.float32 if queries.shape[1] <= 1040 else np.float64
    products = (small_q.astype(exact) @ small_c.astype(exact).T).astype(np.float64)
    products *= step_q[:, None] * step_c
    width = queries.shape[1]
    error = step_q[:, None] / 2 * sum_c + step_c / 2 * (sum_q + width * step_q / 2)[:, None]
    error = error * (1 + 1e-9) + 1e-300
    lowest, highest = products - error, products + error
    own = query_ids[:, None] == ids
    lowest[own] = highest[own] = -np.inf
    place = max(0, len(ids) - k)
    bar = np.partition(lowest, place, axis=1)[:, place]
    for i, query in enumerate(query_ids):
        near = np.flatnonzero((highest[i] >= bar[i]) & ~own[i])
        scores = candidates[near] @ queries[i]
        best = np.lexsort((ids[near], -scores))[:k]
        yield query, ids[near][best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The k nearest vectors of each query: query_id, rank (from 1), the id and the score.

    Both tables have the id and vector columns; a query is not its own neighbour. Equal scores
    are ordered by smaller id. Vectors that are null, zero, or hold a null or non-finite
    component take no part, and vectors are only compared with those of their own length. Ids
    are distinct integers. A query with no candidates, or an empty table, gives no rows.
    """
    ship_package(vectors.sparkSession)
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        zero = F.forall(vector, lambda x: x == 0)
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) \
            .where(~odd & ~zero & F.col("id").isNotNull()).withColumn("width", F.size("vector"))

    vectors, queries = usable(vectors), usable(queries)
    columns = max(16, -(-vectors.count() // CANDIDATES))
    rows = max(1, -(-queries.count() // QUERIES))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = list(tile_best(left["id"].to_numpy(), _matrix(left["vector"]),
                                   right["id"].to_numpy(), _matrix(right["vector"]), k))
        sizes = [len(ids) for _, ids, _ in found]
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], sizes).astype(np.int64)),
            "id": pa.array(np.concatenate([np.zeros(0, np.int64), *[x for _, x, _ in found]])),
            "score": pa.array(np.concatenate([np.zeros(0), *[x for _, _, x in found]]))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -other))
                else:
                    heapq.heappushpop(heap, (score, -other))
        rows = [(query, rank, -other, score) for query, heap in heaps.items()
                for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
        for start in range(0, len(rows), 10_000):
            columns = zip(*rows[start:start + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()),
                                                strict=True)],
                ["query_id", "rank", id_column, "score"])

    keys = ["width", "row", "column"]
    return dealt(queries, "row", rows, "column", columns).groupBy(*keys) \
        .cogroup(dealt(vectors, "column", columns, "row", rows).groupBy(*keys)) \
        .applyInArrow(tile, "query_id long, id long, score double") \
        .repartition("query_id") \
        .mapInArrow(merge, f"query_id long, rank int, `{id_column}` long, score double")
