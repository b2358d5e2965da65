"""Erasure of people's data from the version logs, as a privacy request demands.

An account's rows lead to further ones: its memberships, attempts and responses, the answers that only those responses name,
and the tags on any of them.  Every version goes, not just the latest.  Marks that an erased person left on other people's
attempts are taken out of rows that stay.

Only ids of erased rows are joined to the logs, so Spark broadcasts them while they are few, and no log is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_dir
from strata.sources.tables import read_table, table_path

MARKERS = ("teacher_id", "audit_teacher_id")  # people named on others' attempts
ERASED_BY_DEFAULT = (2, 3, 5)


def _marked(log: DataFrame, keys: DataFrame, column: str | Column, mark: str) -> DataFrame:
    """``log`` with a boolean ``mark``: whether ``column`` is among the distinct, non-null ``keys(key)``."""
    found = keys.select(F.col("key").alias(f"{mark}_key"), F.lit(True).alias(mark))
    value = log[column] if isinstance(column, str) else column
    return log.join(found, value == found[f"{mark}_key"], "left").drop(f"{mark}_key").fillna(False, [mark])


def _keys(rows: DataFrame, *columns: str) -> DataFrame:
    """The distinct non-null values of some columns, as ``key``."""
    return rows.select(F.explode(F.array(*columns)).alias("key")).where("key is not null").distinct()


def _owned(log: DataFrame, users: DataFrame) -> DataFrame:
    """``log`` with ``erased``: rows whose ``id`` has any version of one of ``users``; rows without an id stand for themselves."""
    own = _marked(log, users, "user_id", "own")
    every_version = _marked(own, _keys(own.where("own"), "id"), "id", "erased")
    return every_version.withColumn("erased", F.col("erased") | (F.col("id").isNull() & F.col("own"))).drop("own")


def mark_erased(logs: dict[str, DataFrame], users: DataFrame) -> dict[str, DataFrame]:
    """The six logs that hold personal data, each with ``erased`` for the rows to remove.

    ``users(key)`` has the ids of the people concerned.  An answer goes if an erased response names it, as answer or as
    correction, and no remaining one does.
    """
    out = {"users": _marked(logs["users"], users, "id", "erased")}
    for name in ("school_users", "users_papers", "users_questions"):
        out[name] = _owned(logs[name], users)
    responses = out["users_questions"]
    named = _keys(responses.where("erased"), "answer_id", "correction_id")
    kept = responses.where("not erased").select(F.explode(F.array("answer_id", "correction_id")).alias("key"))
    answers = named.join(kept.join(named, "key", "left_semi").distinct(), "key", "left_anti")
    out["answers"] = _marked(logs["answers"], answers, "id", "erased")

    def of(kind: str, keys: DataFrame) -> DataFrame:
        return keys.select(F.struct(F.lit(kind).alias("kind"), F.col("key").alias("id")).alias("key"))

    tagged = of("User", users).unionByName(of("UsersPaper", _keys(out["users_papers"].where("erased"), "id"))).unionByName(
        of("Answer", answers.join(_keys(logs["answers"], "id"), "key", "left_semi")))
    target = F.struct(F.col("taggable_type").alias("kind"), F.col("taggable_id").alias("id"))
    out["taggings"] = _marked(logs["taggings"], tagged, target, "erased")
    return out


def erase(spark: SparkSession, root: str, user_ids: Sequence[int], dest: str) -> DataFrame:
    """Write the logs under ``root`` that hold personal data to ``dest``, without that of some users.

    Rows that stay are unchanged, but that the users' ids are taken out of the columns in ``MARKERS``.  Returns a row per
    table: ``table_name``, ``erased_rows``, ``changed_rows`` and ``remaining_rows``.  ``dest`` is a new folder; the logs under
    ``root`` aren't touched, and erasing the same users from ``dest`` changes nothing.
    """
    users = spark.createDataFrame([(i,) for i in sorted(set(user_ids))], "key bigint")
    logs = {name: read_table(spark, root, name) for name in
            ("users", "school_users", "users_papers", "users_questions", "answers", "taggings")}
    counts = []
    for name, marked in mark_erased(logs, users).items():
        changed = F.lit(False)
        for column in MARKERS if name == "users_papers" else ():
            marked = _marked(marked, users, column, f"hides_{column}")
            changed = changed | F.col(f"hides_{column}")
            marked = marked.withColumn(column, F.when(~F.col(f"hides_{column}"), F.col(column)))
        rows = Observation()
        observed = marked.observe(rows, F.count_if("erased").alias("erased"), F.count_if(~F.col("erased") & changed).alias("changed"),
                                  F.count_if(~F.col("erased")).alias("remaining"))
        observed.where("not erased").select(logs[name].columns).write.parquet(table_path(dest, name))
        counts.append((name, rows.get["erased"], rows.get["changed"], rows.get["remaining"]))
    return spark.createDataFrame(counts, "table_name string, erased_rows bigint, changed_rows bigint, remaining_rows bigint")


def erase_users(spark: SparkSession, root: str, user_ids: Sequence[int] = ERASED_BY_DEFAULT, dest: str | None = None) -> DataFrame:
    """How many rows of each log an erasure removed and changed; the logs without them are in ``dest``, or a new folder."""
    return erase(spark, root, user_ids, dest or fresh_dir(spark, "erased"))


# --- the same result stated in SQL (DuckDB), used by the tests -------------------------------------------


def _owned_sql(table: str) -> str:
    return f"""SELECT *, coalesce(CASE WHEN id IS NULL THEN user_id IN (FROM gone)
      ELSE id IN (SELECT id FROM {table} WHERE user_id IN (FROM gone) AND id IS NOT NULL) END, false) AS erased FROM {table}"""


ERASE_USERS_SQL = f"""
WITH gone(id) AS (VALUES {', '.join(f'({i})' for i in ERASED_BY_DEFAULT)}),
members AS ({_owned_sql('school_users')}), attempts AS ({_owned_sql('users_papers')}),
responses AS ({_owned_sql('users_questions')}),
named AS (SELECT answer_id AS id, erased FROM responses UNION ALL SELECT correction_id, erased FROM responses),
orphans AS (SELECT id FROM named WHERE id IS NOT NULL GROUP BY id HAVING bool_and(erased)),
texts AS (SELECT id IN (FROM orphans) AND id IS NOT NULL AS erased, false AS changed FROM answers),
links AS (SELECT coalesce(taggable_type = 'User' AND taggable_id IN (FROM gone)
    OR taggable_type = 'UsersPaper' AND taggable_id IN (SELECT id FROM attempts WHERE erased AND id IS NOT NULL)
    OR taggable_type = 'Answer' AND taggable_id IN (SELECT id FROM answers WHERE id IN (FROM orphans)), false) AS erased FROM taggings),
marked AS (
  SELECT 'users' AS table_name, coalesce(id IN (FROM gone), false) AS erased, false AS changed FROM users
  UNION ALL SELECT 'school_users', erased, false FROM members
  UNION ALL SELECT 'users_papers', erased, coalesce(teacher_id IN (FROM gone), false) OR coalesce(audit_teacher_id IN (FROM gone), false) FROM attempts
  UNION ALL SELECT 'users_questions', erased, false FROM responses
  UNION ALL SELECT 'answers', erased, false FROM texts
  UNION ALL SELECT 'taggings', erased, false FROM links)
SELECT table_name, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (changed AND NOT erased) AS changed_rows,
       count(*) FILTER (NOT erased) AS remaining_rows
FROM marked GROUP BY table_name
"""
