"""Dense sequence numbers in key order, computed without a single-task global sort.

``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` alone is not dense.  Here the rows are range
partitioned on the key (ties broken by a row hash, so one hot key still spreads
over several partitions), sorted within partitions, and numbered by their position
in the partition plus the number of rows in all earlier partitions.  Only one count
per partition reaches the driver; the offsets table has one row per partition and
is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_sequence(df: DataFrame, order_col: str | list[str], seq_col: str, start: int = 0,
                  num_partitions: int | None = None, _persisted: list | None = None) -> DataFrame:
    """Add ``seq_col`` = ``start`` + 1-based rank of the row by ascending ``order_col``, NULLs last.

    ``order_col`` may list several columns (lexicographic order).

    Ranks are dense (``start+1 .. start+n``); equal keys get distinct, consecutive
    numbers in an unspecified order.  The range-partitioned rows stay persisted for
    the numbering pass; use ``sequenced`` to release them after a write.
    """
    spark = df.sparkSession
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [order_col] if isinstance(order_col, str) else list(order_col)
    order: list[Column] = [F.col(k).asc_nulls_last() for k in keys] + [tiebreak.asc()]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if _persisted is not None:
        _persisted.append(ranged)
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], start
    for part, count in counts:
        offsets.append((part, running))
        running += count
    if not offsets:
        ranged.unpersist()
        return df.withColumn(seq_col, F.lit(None).cast("bigint")).limit(0)
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    numbered = ranged.join(F.broadcast(offsets_df), "_part").withColumn(
        seq_col, F.col("_offset") + F.col("_pos") + F.lit(1)
    )
    return numbered.select(*df.columns, seq_col)


@contextmanager
def sequenced(df: DataFrame, order_col: str, seq_col: str, start: int = 0,
              num_partitions: int | None = None) -> Iterator[DataFrame]:
    """``with_sequence`` whose persisted blocks are released when the block ends (write inside it)."""
    persisted: list = []
    try:
        yield with_sequence(df, order_col, seq_col, start, num_partitions, _persisted=persisted)
    finally:
        for cached in persisted:
            cached.unpersist()


def with_neighbour(df: DataFrame, key: str, order: str, columns: list[str], offset: int,
                   prefix: str) -> DataFrame:
    """Attach columns of the row ``offset`` places away within the same ``key``, by ``order``.

    ``offset=-1`` gives the previous row (like ``lag``), ``+1`` the next (like ``lead``);
    the attached columns are NULL and ``{prefix}exists`` false when there is none.
    Rows are numbered by (key, order) with ``with_sequence`` and joined to their
    neighbour on the unique number, so no per-key window exists and one key holding a
    large share of the rows costs no more than any other.
    """
    numbered = with_sequence(df, [key, order], "_seq")
    neighbour = numbered.select(
        (F.col("_seq") - F.lit(offset)).alias("_seq"), F.col(key).alias("_nkey"), F.lit(True).alias("_found"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    joined = numbered.join(neighbour, "_seq", "left")
    # NULL keys form one group, as in a window; _found tells a missing neighbour from a NULL key.
    same = F.coalesce(F.col("_found"), F.lit(False)) & F.col("_nkey").eqNullSafe(F.col(key))
    return joined.select(
        *df.columns,
        *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in columns],
        same.alias(f"{prefix}exists"),
    )
