"""Exact search for the vectors with the greatest inner products.

Distances of every vector to a set of pivot vectors are computed once.  By the
triangle inequality a query ``q`` and a vector ``x`` are at least
``max |d(q, p) - d(x, p)|`` apart over all pivots ``p``, and as
``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` that gives an upper bound of their inner
product.  Candidates are evaluated in the order of their bounds until the next
bound is below the k-th best score, so nothing that belongs to the result is
missed.  Inner products of the pivots themselves give the first k-th score.

Queries and vectors are split into blocks of bounded size; each task searches
one block of vectors for one block of queries, and the best of all blocks are
merged.  Vectors are whole numbers; scores must stay below 2^53.

Vectors that are null, or hold null or non-finite components, take no part,
nor do rows without an id.  A shorter vector counts as filled up with zeros.
Rows are candidates each, also if repeated; for queries with equal ids the
least vector stands.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import table

K, PIVOTS, EVERY, SCALE = 20, 32, 20, 64
BLOCK_QUERIES, BLOCK_VECTORS = 1024, 8192
STEP = 256
SCHEMA = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _distances(x: np.ndarray, norms: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each pivot (rows) to each vector."""
    squares = norms + (pivots**2).sum(axis=1)[:, None] - 2 * pivots @ x.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def _best(query_id: int, q: np.ndarray, bound: np.ndarray, floor: float, x: np.ndarray, ids: np.ndarray, k: int):
    """Positions and scores of the ``k`` best vectors for one query, in order."""
    left = np.flatnonzero((bound >= floor) & (ids != query_id))
    at, scores, step = np.zeros(0, np.int64), np.zeros(0), STEP
    while len(left):
        # The candidates with the greatest bounds come first.
        if len(left) > step:
            order = np.argpartition(-bound[left], step)
            now, left = left[order[:step]], left[order[step:]]
        else:
            now, left = left, left[:0]
        new = x[now] @ q if 4 * len(now) < len(x) else (x @ q)[now]
        good = new >= floor
        at, scores = np.concatenate([at, now[good]]), np.concatenate([scores, new[good]])
        if len(at) >= k:
            order = np.lexsort((ids[at], -scores))[:k]
            at, scores = at[order], scores[order]
            floor = max(floor, scores[-1])
        left, step = left[bound[left] >= floor], step * 16
    order = np.lexsort((ids[at], -scores))
    return at[order], scores[order]


def _search(pivots: np.ndarray, k: int):
    width = pivots.shape[1]

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, x, ids = _matrix(queries["v"], width), _matrix(vectors["v"], width), vectors["id"].to_numpy()
        q_norms, x_norms = (q**2).sum(axis=1), (x**2).sum(axis=1)
        to_q, to_x = _distances(q, q_norms, pivots), _distances(x, x_norms, pivots)
        if max(q_norms.max(), x_norms.max()) < 1 << 24:
            # No product, nor any part of its sum, exceeds what single precision holds exactly.
            q, x = q.astype(np.float32), x.astype(np.float32)
        found, apart, gap = [], np.empty(len(x), np.float32), np.empty(len(x), np.float32)
        for i, query_id in enumerate(queries["id"]):
            apart.fill(0)
            for p in range(len(pivots)):
                np.subtract(to_x[p], to_q[p, i], out=gap)
                np.maximum(apart, np.abs(gap, out=gap), out=apart)
            # Rounding of the distances is far below the allowance.
            slack = 1 + 1e-5 * (x_norms + q_norms[i])
            bound = (q_norms[i] + x_norms - apart.astype(float) ** 2) / 2 + slack
            at, scores = _best(query_id, q[i], bound, queries["floor"].iat[i], x, ids, k)
            found.append(np.stack([np.full(len(at), query_id), ids[at], scores.astype(np.int64)], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])

    return search


def _floors(pivot_ids: np.ndarray, pivots: np.ndarray, k: int):
    """A score that at least ``k`` vectors other than the query reach."""

    def floors(batches):
        for rows in batches:
            scores = _matrix(rows["v"], pivots.shape[1]) @ pivots.T
            scores[rows["id"].to_numpy()[:, None] == pivot_ids] = -np.inf
            rows["floor"] = np.sort(scores, axis=1)[:, -k] if len(pivots) >= k else -np.inf
            yield rows

    return floors


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = K, pivots: int = PIVOTS,
    block_queries: int = BLOCK_QUERIES, block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """For the rows of ``vectors`` (id long, v array<long>) where ``is_query``
    holds, the ``k`` other rows with the greatest inner products.

    Returns (query_id, rank from 1, vec_id, score).
    """
    spark = vectors.sparkSession
    n, n_queries, width = vectors.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.coalesce(F.max(F.size("v")), F.lit(0))
    ).first()
    chosen = vectors.orderBy(F.xxhash64("id"), "id", "v").limit(pivots).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = _matrix(pd.Series([r.v for r in chosen]), width)
    row_blocks, query_blocks = n // block_vectors + 1, n_queries // block_queries + 1

    queries = vectors.where(is_query).groupBy("id").agg(F.min("v").alias("v")).select("id", "v", F.lit(0.0).alias("floor"))
    queries = queries.mapInPandas(_floors(np.array([r.id for r in chosen]), points, k), "id long, v array<long>, floor double")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = queries.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("vb", every(row_blocks))
    rows = vectors.withColumn("vb", F.pmod(F.xxhash64("id", "v"), F.lit(row_blocks)).cast("int")).withColumn("qb", every(query_blocks))
    found = queries.groupBy("qb", "vb").cogroup(rows.groupBy("qb", "vb")).applyInPandas(_search(points, k), SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = table(spark, data_dir, "embeddings").where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return top_inner_products(
        vectors.select(F.col("vec_id").cast("long").alias("id"), whole.alias("v")), F.col("id") % EVERY == 0
    )
