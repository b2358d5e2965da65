"""Mixing sources to target weights by Poisson replication.

A source's target number of rows over the number it has is the mean number of times that each of its documents should
appear.  Each document draws its count from the Poisson distribution with that mean, so a source is thinned or repeated
without looking at other documents.  The draw is a hash of the document and a seed: a rerun or a lost task repeats it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import packed, unpacked
from strata.sources.tables import read_table

MAX_BROADCAST_SOURCES = 100_000
LARGEST_MEAN = 500  # of one draw, so that the chance of no copy is no rounded zero


def _uniform(*columns: Column) -> Column:
    """A number from 0 up to 1, fixed by the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """The count at which the Poisson distribution with this mean, at most ``LARGEST_MEAN``, first exceeds ``uniform``."""
    start = F.struct(F.exp(-mean).alias("chance"), F.exp(-mean).alias("total"), F.lit(0).alias("count"))
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")

    def step(state: Column, i: Column) -> Column:
        chance = state["chance"] * mean / i
        return F.struct(chance.alias("chance"), (state["total"] + chance).alias("total"),
                        F.when(uniform >= state["total"], i).otherwise(state["count"]).alias("count"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])


def poisson_count(mean: Column, uniform: Column) -> Column:
    """The Poisson count with this mean that ``uniform``, a number from 0 up to 1, stands for.

    The sum of Poisson counts is one with the sum of their means, so a large mean is drawn in equal parts, of which all but
    the first take a hash of ``uniform``.
    """
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    draws = F.transform(F.sequence(F.lit(1), parts), lambda i: poisson_quantile(
        mean / parts, F.when(i == 1, uniform).otherwise(_uniform(uniform, i))))
    return F.when(mean > 0, F.aggregate(draws, F.lit(0), lambda total, n: total + n)).otherwise(F.lit(0))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, rows: int | None = None,
                seed: int = 0) -> DataFrame:
    """A shuffled mixture of ``docs`` in which each ``source`` has its share.

    Args:
        docs: documents with ``doc_id``, ``source`` and any other columns, which are passed through.
        weights: share of each source in the mixture, relative to each other; sources not named get none.  Without it,
            all sources weigh the same.  A null source is a source of its own.
        rows: expected number of rows of the mixture; as many as ``docs`` has if not given.
        seed: another seed gives another draw and another order.

    Adds ``copy`` (from 1), replacing a column of that name.  Rows with equal ``doc_id`` and ``text`` (if there is one)
    draw equal counts, so different texts without an id draw on their own.  Rows come in random
    order over the whole table, so any run of partitions is a fair sample of the mixture.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy("source").agg(F.count("*").alias("_size"))
    if weights is not None:
        if any(not math.isfinite(w) or w < 0 for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "_source string, _weight double")
        sizes = sizes.join(given, sizes["source"].eqNullSafe(given["_source"])).drop("_source")
    else:
        sizes = sizes.withColumn("_weight", F.lit(1.0))
    totals = sizes.agg(F.count("*"), F.sum("_weight")).first()
    wanted = docs.count() if rows is None else rows
    mean = F.col("_weight") / F.lit(totals[1] or 1.0) * F.lit(float(wanted)) / F.col("_size")
    means = sizes.select(F.col("source").alias("mean_of"), mean.alias("mean"))
    if totals[0] <= MAX_BROADCAST_SOURCES:
        means = F.broadcast(means)
    columns = [c for c in docs.columns if c != "copy"]
    key = F.xxhash64(*[F.col(f"row.{c}") for c in ("doc_id", "text") if c in docs.columns])
    count = poisson_count(F.col("mean"), _uniform(F.lit(seed), key))
    counted = docs.select(packed(docs)).join(means, F.col("row.source").eqNullSafe(F.col("mean_of"))).select(
        "row", count.alias("count")).where("count > 0")
    copies = counted.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    placed = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), key, "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select(*unpacked(columns), "copy")


def balanced_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed so that every source has the same expected number of rows."""
    return mix_sources(read_table(spark, root, "documents"))
