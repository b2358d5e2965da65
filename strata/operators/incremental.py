"""Incremental extraction, schema conforming, batch marks, cursor advance and keyed upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import ntz_literal


def changed_since(source: DataFrame, last_id: int | None, last_fetch: dt.datetime | None,
                  id_col: str = "id", time_col: str = "updated_at") -> Column:
    """Predicate of rows that are new or changed since a cursor.

    ``id > last_id OR time_col > last_fetch``, both strict, a date comparing as its
    midnight.  A NULL cursor part is an open bound (that test passes for every row,
    so a first run loads everything); a NULL row value fails only its own test.  A
    source without ``time_col`` falls back to the id test, so updates are not seen.
    """
    # Used as a filter, where NULL already counts as false; a coalesce wrapper would
    # stop the predicate from being pushed into the Parquet or JDBC scan.
    id_test = F.lit(True) if last_id is None else F.col(id_col) > F.lit(last_id)
    if time_col not in source.columns:
        return id_test
    if last_fetch is None:
        time_test = F.lit(True)
    else:
        bound = ntz_literal(last_fetch)
        time_test = F.col(time_col).cast("timestamp_ntz") > bound
    return id_test | time_test


def extract_changed(source: DataFrame, last_id: int | None, last_fetch: dt.datetime | None,
                    id_col: str = "id", time_col: str = "updated_at") -> DataFrame:
    """Rows of ``source`` new or changed since the cursor; the filter is pushed into the scan."""
    return source.where(changed_since(source, last_id, last_fetch, id_col, time_col))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to ``schema``: drop columns it lacks, fill missing ones with typed NULLs, cast the rest.

    Unlike ``DataFrame.to``, this also coerces between types (text to numbers, for example).
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def high_water_mark(batch: DataFrame, id_col: str = "id") -> DataFrame:
    """One row: ``max_id`` (greatest non-NULL id, 0 when there is none) and ``row_count`` (repeats included)."""
    return batch.agg(
        F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("max_id"),
        F.count(F.lit(1)).alias("row_count"),
    )


def advanced_last_id(old: Column, mark: Column) -> Column:
    """New ``last_id`` from the old cursor and a batch mark (0 = no ids): never moves backwards."""
    return (F.when(mark == 0, old).when(old.isNull(), mark).otherwise(F.greatest(old, mark))).cast("bigint")


def upsert(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``batch`` plus rows of ``target`` whose key occurs in no batch row; NULL keys never match."""
    kept = target.join(batch.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct(),
                       F.col(key) == F.col("_k"), "left_anti")
    return batch.unionByName(kept)
