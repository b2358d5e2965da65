"""Repairs of the data itself: names spelt twice, people registered twice, and rows whose references lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.similar import similar_names as similar
from strata.plans.hierarchy import LEVELS, filed_rows
from strata.plans.reports import email_key
from strata.plans.snapshots import latest_table
from strata.plans.sync import FOREIGN_KEYS
from strata.session import fresh_dir
from strata.sources.tables import read_table, table_path


def similar_names(spark: SparkSession, root: str) -> DataFrame:
    """Tags and catalogue entries whose names are probably one name spelt differently, which splits one node into several."""
    filed = filed_rows(read_table(spark, root, "question_bank"))
    levels = zip(LEVELS, ("tb", "ch", "sc", "kp"), strict=True)
    names = filed.select(F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.col(c).alias("name")) for label, c in levels])).alias("n"))
    return similar(names.select("n.*").unionByName(latest_table(spark, root, "tags").select(F.lit("Tag").alias("label"), "name")))


# --- people who registered more than once --------------------------------------------------------------

USER_COLUMNS = {"school_users": ("user_id",), "users_papers": ("user_id", "teacher_id", "audit_teacher_id"),
                "users_questions": ("user_id",), "taggings": ("taggable_id",)}


def retired_accounts(users: DataFrame) -> DataFrame:
    """``(user_id, kept_id)`` for every account to give up.

    Accounts that ever had the same email, white space and case apart, belong to one person, and so do those linked through
    others.  The smallest id of a person is kept.
    """
    emails = users.select(F.col("id").alias("u"), email_key().alias("email")).where("u is not null and email != ''").distinct()
    # One link from each account to the first with its email; a shared email doesn't pair all its accounts.
    links = emails.join(emails.groupBy("email").agg(F.min("u").alias("v")), "email").where("u != v").select("u", "v")
    found = connected_components(links)
    return found.where("vertex != component").select(F.col("vertex").alias("user_id"), F.col("component").alias("kept_id"))


def merge_accounts(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Merge the accounts of people who registered more than once; a row per account given up.

    The logs that name users are written to ``dest``, a new folder, with the ids of the accounts kept; the rows of those given
    up move from ``users`` to ``retired_users``.  ``moved_references`` counts the values replaced, in all versions of rows.
    """
    dest = dest or fresh_dir(spark, "accounts")
    users = read_table(spark, root, "users")
    retired_accounts(users).write.parquet(table_path(dest, "retired_accounts"))
    retired = spark.read.schema("user_id bigint, kept_id bigint").parquet(table_path(dest, "retired_accounts"))
    ids = retired.select(F.col("user_id").alias("id"))
    users.join(ids, "id", "left_anti").select(users.columns).write.parquet(table_path(dest, "users"))
    users.join(ids, "id", "left_semi").select(users.columns).write.parquet(table_path(dest, "retired_users"))

    named = []
    for table, columns in USER_COLUMNS.items():
        log = moved = read_table(spark, root, table)
        is_user = F.lit(True) if table != "taggings" else F.coalesce(F.col("taggable_type") == "User", F.lit(False))
        for column in columns:
            moved = moved.join(retired.toDF("old_id", "new_id"), is_user & (F.col(column) == F.col("old_id")), "left").withColumn(
                column, F.coalesce("new_id", column)).drop("old_id", "new_id")
        moved.select(log.columns).write.parquet(table_path(dest, table))
        named.append(log.where(is_user).select(F.explode(F.array(*columns)).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("n")))
    counts = reduce(DataFrame.unionByName, named).groupBy("user_id").agg(F.sum("n").alias("n"))
    return retired.join(counts, "user_id", "left").select("user_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("moved_references"))


# --- references that lead nowhere ----------------------------------------------------------------------

LOAD_ORDER = ("users", "schools", "papers", "answers", "school_users", "questions", "users_papers", "users_questions")


def load_with_quarantine(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load the current tables so that every reference holds; list the rows held back, with the columns at fault.

    Tables are loaded after those that they refer to, so a row held back holds back all that depend on it.  ``dest``, a new
    folder, gets the accepted rows of each table under its name, and the others, with ``reasons``, under ``quarantine``.
    """
    dest = dest or fresh_dir(spark, "load")
    held = []
    for table in LOAD_ORDER:
        rows = checked = latest_table(spark, root, table)
        reasons = [F.when(F.col("id").isNull(), F.lit("id"))]
        for _, column, parent in (key for key in FOREIGN_KEYS if key[0] == table):
            known = read_table(spark, dest, parent).select(F.col("id").alias(f"{column}_known"))
            checked = checked.join(known, F.col(column) == F.col(f"{column}_known"), "left")
            reasons.append(F.when(F.col(column).isNotNull() & F.col(f"{column}_known").isNull(), F.lit(column)))
        checked = checked.select(*rows.columns, F.array_sort(F.array_compact(F.array(*reasons))).alias("reasons"))
        path = table_path(f"{dest}/checked", table)
        checked.write.parquet(path)
        checked = spark.read.schema(checked.schema).parquet(path)
        checked.where(F.size("reasons") == 0).drop("reasons").write.parquet(table_path(dest, table))
        rejected = checked.where(F.size("reasons") > 0)
        rejected.write.parquet(table_path(f"{dest}/quarantine", table))
        held.append(rejected.select(F.lit(table).alias("table_name"), "sync_id", "id", "reasons"))
    return reduce(DataFrame.unionByName, held)
