"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds.  Every round is a
grouped ``min`` (combined map-side, so a hub vertex costs one partial row per task)
and an equi-join; the edge set is checkpointed each round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(mins, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).where("hi != lo")
    mins = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = oriented.join(mins, "hi")
    out = joined.select(F.col("lo").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select(F.col("hi").alias("u"), F.col("m").alias("v")))
    return out.where("u != v").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every component of the distinct ``edges`` (``u`` greater than ``v``) is a star around its smallest vertex.

    That is so when each vertex has one smaller neighbour at most, and none if it has greater ones.
    """
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("vertex"), F.lit(1).alias("smaller"), F.lit(0).alias("greater")),
                                          F.struct(F.col("v").alias("vertex"), F.lit(0).alias("smaller"), F.lit(1).alias("greater")))
                                  ).alias("end")).select("end.*")
    degrees = ends.groupBy("vertex").agg(F.sum("smaller").alias("smaller"), F.max("greater").alias("greater"))
    return degrees.where("smaller + greater > 1").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(u, v)``; component = smallest vertex id in it."""
    current = edges.select(F.greatest("u", "v").cast("long").alias("u"), F.least("u", "v").cast("long").alias("v"))
    current = current.where("u != v").distinct().checkpoint()
    for _ in range(max_rounds):
        if _all_stars(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.withColumnRenamed("v", "m")  # the vertices with a smaller one in their component
    vertices = edges.select(F.col("u").cast("long").alias("vertex")).unionByName(
        edges.select(F.col("v").cast("long").alias("vertex"))).distinct()
    return vertices.join(labels, vertices["vertex"] == labels["u"], "left").select(
        "vertex", F.least("vertex", F.coalesce("m", "vertex")).alias("component"))
