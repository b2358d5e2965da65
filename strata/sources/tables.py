"""Reading named tables from a data folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    from strata.session import path_exists

    return path_exists(spark, table_path(root, name))
