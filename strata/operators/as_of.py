"""As-of joins: each row gets the version of something that held on its day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_version_as_of(rows: DataFrame, versions: DataFrame, key: str, day: str, of: str, since: str, order: str,
                       columns: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a struct ``name`` of ``columns`` from the version that held on their ``day``.

    Among the ``versions`` whose ``of`` equals a row's ``key`` and whose date ``since`` isn't after its ``day``, that is the one
    with the latest date, ties going to the greatest ``order``.  The struct is NULL where there is none.

    Rows never meet all versions.  Both sides are first reduced to one entry per key and day, which are put in order together,
    so a key with very many rows or versions costs no more than its days.  The result is then joined to the rows.
    """
    held = versions.where(F.col(of).isNotNull() & F.col(since).isNotNull()).groupBy(F.col(of).alias("_of"), F.col(since).alias("_day")).agg(
        F.max_by(F.struct(*columns), F.col(order)).alias(name))
    asked = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(F.col(key).alias("_of"), F.col(day).alias("_day")).distinct()
    nothing = F.lit(None).cast(held.schema[name].dataType)
    both = held.withColumn("_asks", F.lit(False)).unionByName(asked.select("_of", "_day", nothing.alias(name), F.lit(True).alias("_asks")))
    so_far = Window.partitionBy("_of").orderBy("_day", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    answers = both.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where("_asks").drop("_asks")
    return rows.join(answers, (rows[key] == answers["_of"]) & (rows[day] == answers["_day"]), "left").drop("_of", "_day")
