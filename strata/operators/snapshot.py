"""Latest-version snapshots of append-only version logs.

A version log holds one row per sync of a source row; ``id`` is the business key
and the surrogate ``sync_id`` orders the versions.  The snapshot keeps, per id, the
row with the greatest ``sync_id``; NULL ids form one group like any other value.

Plan: one shuffle on the key.  ``row_number() == 1`` over a window lets Spark put a
``WindowGroupLimit`` before the exchange, so each map task ships only its own
newest row per key.  Version counts per id are small, so the window partitions
stay small; filters on non-key columns must come after this step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(log: DataFrame, key: str | Sequence[str] = "id", order: str = "sync_id") -> DataFrame:
    """For each key value, the row with the greatest ``order``; all columns once, unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return log.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def latest_as_of(log: DataFrame, as_of: str, time_col: str = "updated_at", key: str = "id",
                 order: str = "sync_id") -> DataFrame:
    """The snapshot as of a date: the latest version among rows dated on or before ``as_of``.

    A later ``sync_id`` wins even when it carries an older date; rows with a NULL
    date are not dated and so never qualify.
    """
    dated = log.where(F.col(time_col) <= F.lit(as_of).cast("date"))
    return latest(dated, key, order)


def live(snapshot: DataFrame, deleted_col: str = "deleted_at") -> DataFrame:
    """Rows of a snapshot that are not soft-deleted."""
    return snapshot.where(F.col(deleted_col).isNull())
