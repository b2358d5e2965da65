"""Data checks: duplicate keys, dangling references and differences between copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``key`` held by more than one row, with their occurrences (NULLs ignored)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1")
            .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                    F.col(key).cast("string").alias("key_value"), "occurrences"))


def missing_parents(child: DataFrame, fk: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """``fk_column`` and ``fk_value`` of the distinct non-NULL values of ``fk`` that equal no ``parent_key`` of ``parent``.

    Both sides are grouped by value, so a parent that very many rows refer to counts once per task and isn't gathered in one.
    """
    named = child.select(F.col(fk).cast("bigint").alias("fk_value"), F.lit(False).alias("held"))
    values = named.unionByName(parent.select(F.col(parent_key).cast("bigint").alias("fk_value"), F.lit(True).alias("held")))
    grouped = values.where("fk_value is not null").groupBy("fk_value").agg(F.bool_or("held").alias("held"))
    return grouped.where("not held").select(F.lit(fk).alias("fk_column"), "fk_value")


def dangling_references(child: DataFrame, missing: DataFrame, fks: Sequence[str], child_table: str, child_key: str = "id") -> DataFrame:
    """A row per child row and reference in ``fks`` whose value is among those of ``missing_parents``."""
    references = F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("fk_value")) for fk in fks])
    named = child.select(F.lit(child_table).alias("child_table"), F.col(child_key).cast("bigint").alias("child_id"), F.inline(references))
    found = named.where("fk_value is not null").join(missing, ["fk_column", "fk_value"], "left_semi")
    return found.select("child_table", "fk_column", "child_id", "fk_value")


def row_differences(source: DataFrame, target: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Keys whose rows in a copy differ from the source: one row per key, none for equal copies.

    ``difference`` is ``missing`` (only in ``source``), ``gone`` (only in ``target``) or ``changed``; ``changed_columns``
    names the differing columns in the order of ``source`` and is empty for the other two.  NULL equals NULL.  Keys are
    unique and not NULL on both sides, and both sides have the same columns.
    """
    columns = [c for c in source.columns if c != key]
    sides = [df.select(F.col(key).alias(f"{side}_key"), F.struct(*columns).alias(side))
             for side, df in (("source", source), ("target", target))]
    both = sides[0].join(sides[1], F.col("source_key") == F.col("target_key"), "full_outer")
    differing = F.array(*[F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"target.{c}")), F.lit(c)) for c in columns])
    difference = F.when(F.col("target_key").isNull(), "missing").when(F.col("source_key").isNull(), "gone").otherwise("changed")
    found = both.select(F.lit(table_name).alias("table_name"), F.coalesce("source_key", "target_key").alias(key),
                        difference.alias("difference"),
                        F.when(difference == "changed", F.array_compact(differing)).otherwise(
                            F.array().cast("array<string>")).alias("changed_columns"))
    return found.where("difference != 'changed' or size(changed_columns) > 0")
