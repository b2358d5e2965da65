"""Exact top-k search by inner product, with a table of distances to pivots.

Distances of all vectors to a few pivots are computed once.  By the triangle inequality they bound the distance of a query
to any candidate from below, and with the lengths of both vectors that bounds the inner product from above.  Candidates
are scored in the order of their bounds until the next bound is below the k-th best score, so the result is exact.

Queries and candidates meet in blocks: each task holds one block of either, and of each block a query keeps its k best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import written
from strata.sources.tables import read_table

PIVOTS = 32
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024
_EXACT = float(2**53)


def _distances(pivots: np.ndarray) -> Callable:
    @F.pandas_udf("array<double>")
    def to_pivots(vectors: pd.Series) -> pd.Series:
        lengths = vectors.map(len).to_numpy()
        out = np.empty(len(vectors), object)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            table = np.zeros((len(rows), pivots.shape[1]))
            shared = min(size, pivots.shape[1])
            table[:, :shared] = np.stack(vectors.iloc[rows].to_list())[:, :shared]
            apart = [np.sqrt(((table - pivot) ** 2).sum(axis=1)) for pivot in pivots]
            for i, distances in zip(rows, np.stack(apart, axis=1) if apart else table[:, :0], strict=True):
                out[i] = distances
        return pd.Series(out)
    return to_pivots


def _products(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers: by floating point where that is exact."""
    largest = float(np.abs(candidates).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if largest < _EXACT:
        return (candidates.astype(float) @ query.astype(float)).astype(np.int64)
    return candidates @ query


def best_of_block(query_id: int, query: np.ndarray, query_distances: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  distances: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of the ``k`` best candidates, equal scores by smaller id, the query's own row apart."""
    lengths = (vectors.astype(float) ** 2).sum(axis=1) + float((query.astype(float) ** 2).sum())
    apart = np.abs(distances - query_distances).max(axis=1) if distances.shape[1] else np.zeros(len(ids))
    bounds = (lengths - apart**2) / 2 + 1e-9 * lengths + 1
    order = np.argsort(-bounds, kind="stable")
    order = order[ids[order] != query_id]
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(order), 512):
        part = order[start:start + 512]
        if len(best) == k and bounds[part[0]] < best[-1]:
            break
        best_ids = np.concatenate((best_ids, ids[part]))
        best = np.concatenate((best, _products(vectors[part], query)))
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return [(query_id, int(i), int(s)) for i, s in zip(best_ids, best, strict=True)]


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of each ``vec_id``, that with the smallest vector."""
    if rows["vec_id"].is_unique:
        return rows
    return rows.loc[rows["vector"].map(tuple).sort_values(kind="stable").index].drop_duplicates("vec_id")


def _search(k: int):
    def run(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        queries, candidates = _once(queries), _once(candidates)
        if len(queries) and len(candidates):
            ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_list())
            distances = np.stack(candidates["distances"].to_list())
            for query_id, vector, apart in zip(queries["vec_id"], queries["vector"], queries["distances"], strict=True):
                found += best_of_block(int(query_id), vector, apart, ids, vectors, distances, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, vector)`` with the highest inner product, for every row where ``is_query`` holds.

    ``vector`` is an array of whole numbers.  Vectors are compared with those of their own length only.  Rows that are null
    in either column, or hold a null, take no part.  Rows that repeat an id count once, with the smallest vector.  A query with
    fewer than ``k`` candidates gets all of them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by smaller ``vec_id``.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                          is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    hashed = rows.select("vector", F.xxhash64("vector").alias("hash"))
    least = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(PIVOTS).collect()]
    pivots = [r["vector"] for r in hashed.where(F.col("hash").isin(least)).groupBy("hash").agg(F.min("vector").alias("vector")).collect()]
    table = np.zeros((len(pivots), max(map(len, pivots), default=0)))
    for i, pivot in enumerate(pivots):
        table[i, :len(pivot)] = pivot
    rows = written(rows.select("*", F.size("vector").alias("size"), _distances(table)("vector").alias("distances")), "pivots")
    counts = rows.agg(F.count("*"), F.count_if(F.col("is_query"))).first()
    n_blocks, n_parts = counts[0] // CANDIDATE_BLOCK + 1, counts[1] // QUERY_BLOCK + 1
    keys = ["size", "block", "part"]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("vec_id", "vector", "distances", "size", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("long").alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other)).groupBy(*keys)

    found = dealt(rows.where("is_query"), "part", n_parts, "block", n_blocks).cogroup(
        dealt(rows, "block", n_blocks, "part", n_parts)).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, by the inner product of components in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, root, "embeddings").where(F.coalesce(finite, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_products(rows.select("vec_id", vector.alias("vector")), F.col("vec_id") % 50 == 0)
