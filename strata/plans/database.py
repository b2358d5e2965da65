"""Copies of an operational database's tables, reconciled column by column."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import LOG_TABLES, type_name
from strata.sources.sqlite import read_sqlite
from strata.sources.tables import read_table, table_path


def column_figures(table: DataFrame, name: str) -> DataFrame:
    """``table_name``, ``column_name``, ``data_type``, ``row_count``, ``null_count`` and ``distinct_count`` of every column.

    Each column is grouped by itself, so a task holds the different values of one column at a time, not of all.
    """
    figures = []
    for field in table.schema:
        values = table.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count("*").alias("rows"))
        figures.append(values.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                                  F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
                                  F.count("value").alias("distinct_count"))
                       .select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                               F.lit(type_name(field.dataType)).alias("data_type"), "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.unionByName, figures)


def load_database(spark: SparkSession, path: str, dest: str, tables: tuple[str, ...] = LOG_TABLES, last_id: int | None = None,
                  last_fetch: dt.datetime | None = None) -> DataFrame:
    """Copy tables of the SQLite database at ``path`` to typed tables under ``dest``, and describe the copy.

    With a cursor, only rows that are new or changed since then leave the database.  The figures of ``column_figures`` are taken
    from the stored copy, so comparing them with the source's shows whether every value survived.
    """
    for name in tables:
        read_sqlite(spark, path, name, last_id, last_fetch).write.parquet(table_path(dest, name))
    return reduce(DataFrame.unionByName, [column_figures(read_table(spark, dest, name), name) for name in tables])
