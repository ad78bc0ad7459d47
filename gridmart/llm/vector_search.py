"""Exact nearest vectors by inner product, through vector approximations.

Every dimension of a block of vectors is quantised into a few cells. Scanning the cells bounds the
score of each vector from above; exact vectors are then read in the order of those bounds until the
k-th best score is certain, that is, until no unread vector's bound reaches it. Blocks of queries
meet blocks of vectors, so a task holds one block of each, whatever the sizes of the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 64
# Vectors per block: small tables still spread over many tasks, large ones repeat fewer queries.
BLOCK_ROWS = (1024, 16384)
QUERY_BLOCK_ROWS = 4096
_NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores and row numbers of each query's ``k`` best vectors of a block, best first.

    Ties go to the smaller id; a query's own id is left out. Missing places have the smallest score.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0) - low) // CELLS + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    floor = low + cells * width
    bounds = (np.maximum(queries, 0).astype(float) @ (floor + width - 1).T.astype(float)
              + np.minimum(queries, 0).astype(float) @ floor.T.astype(float))
    scores = np.full((len(queries), k), _NONE)
    rows = np.zeros((len(queries), k), np.int64)
    open_, read = np.arange(len(queries)), 4 * k
    while len(open_):
        read = min(read, len(ids))
        part = bounds[open_]
        nearest = np.argpartition(-part, read - 1, axis=1)[:, :read]
        nearest.sort(axis=1)
        exact = np.einsum("qd,qrd->qr", queries[open_], vectors[nearest])
        exact[ids[nearest] == query_ids[open_, None]] = _NONE
        best = np.argsort(-exact.astype(object) if (exact == _NONE).all() else -np.maximum(exact, _NONE + 1),
                          axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(exact, best, axis=1)
        scores[open_, :found.shape[1]] = found
        rows[open_, :found.shape[1]] = order[np.take_along_axis(nearest, best, axis=1)]
        if read == len(ids):
            break
        np.put_along_axis(part, nearest, -np.inf, axis=1)
        open_ = open_[part.max(axis=1) >= found[:, -1]]
        read *= 4
    return scores, rows


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found_queries, found_ids, found_scores = [], [], []
        if len(vectors) and len(queries):
            ids, query_ids = vectors["id"].to_numpy(), queries["id"].to_numpy()
            matrix, wanted = _matrix(vectors["vector"]), _matrix(queries["vector"])
            for at in range(0, len(wanted), 512):
                scores, rows = best_in_block(wanted[at:at + 512], query_ids[at:at + 512], matrix, ids, k)
                real = scores != _NONE
                found_queries.append(np.broadcast_to(query_ids[at:at + 512, None], real.shape)[real])
                found_ids.append(ids[rows[real]])
                found_scores.append(scores[real])
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.table({"query_id": join(found_queries), "vec_id": join(found_ids), "score": join(found_scores)})
    return search


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id, rank`` (from 1), ``vec_id, score``.

    Both tables have a long ``id`` and a ``vector`` of longs. The score is the inner product, ties go
    to the smaller id, and a vector never matches a query of its own id. NULL ids and vectors, and
    vectors with a NULL component, take no part; only vectors of equal length are compared. Vectors
    repeated under one id count as often as they stand there. Scores must stay below 2**53.
    """
    usable = "id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors, queries = (t.select("id", "vector", F.size("vector").alias("dims")).filter(usable)
                        for t in (vectors, queries))
    total = vectors.count()
    blocks = -(-total // min(BLOCK_ROWS[1], max(BLOCK_ROWS[0], total // 64))) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    vectors = vectors.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    queries = queries.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))
    keys = ["dims", "block", "query_block"]
    found = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
