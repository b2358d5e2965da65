"""Snapshot exports of the version logs (latest version per business id, then projections and joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import json_member
from strata.operators.snapshot import latest, latest_as_of, live
from strata.session import accept_repeated_members
from strata.sources.tables import read_table

USERS_PAPERS_EXPORT_COLUMNS = (
    "id", "score", "accumulate_score", "status", "teacher_id", "answered_count",
    "user_id", "paper_id", "deleted_at", "updated_at",
)


def latest_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest version per id of the log ``name``."""
    return latest(read_table(spark, root, name))


def users_papers_export(users_papers_log: DataFrame) -> DataFrame:
    """Latest attempts with the exported columns and ``progress`` as JSON text from ``meta``."""
    accept_repeated_members(users_papers_log.sparkSession)
    snap = latest(users_papers_log)
    return snap.select(*USERS_PAPERS_EXPORT_COLUMNS, json_member("meta", "progress").alias("progress"))


def with_answer_only(users_questions_log: DataFrame) -> DataFrame:
    """The log with nothing but its ids left in rows that name no answer.

    Joined to answers, such a row only hides earlier versions, so its other values need not be shuffled.
    """
    return users_questions_log.select(*[
        c if c in ("sync_id", "id", "answer_id") else F.when(F.col("answer_id").isNotNull(), F.col(c)).alias(c)
        for c in users_questions_log.columns])


def users_questions_export(users_questions_log: DataFrame, answers_log: DataFrame) -> DataFrame:
    """Latest responses inner-joined to the latest version of their answer, adding ``writing``."""
    responses = latest(with_answer_only(users_questions_log))
    answers = latest(answers_log).select(F.col("id").alias("_answer_id"), "writing")
    joined = responses.join(answers, responses["answer_id"] == answers["_answer_id"], "inner")
    return joined.select(*responses.columns, "writing")


def taggings_export(taggings_log: DataFrame, tags_log: DataFrame) -> DataFrame:
    """Latest taggings inner-joined to the latest version of their tag, adding the tag ``name``.

    The tag snapshot is small (hundreds of rows) and AQE broadcasts it at run time.
    """
    taggings = latest(taggings_log)
    tags = latest(tags_log).select(F.col("id").alias("_tag_id"), "name")
    joined = taggings.join(tags, taggings["tag_id"] == tags["_tag_id"], "inner")
    return joined.select(*taggings.columns, "name")


# --- jobs -----------------------------------------------------------------------------------------


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the answers log: one row per id with the greatest sync_id."""
    return latest_table(spark, root, "answers")


def snapshot_users(spark: SparkSession, root: str) -> DataFrame:
    """Current users, every column once."""
    return latest_table(spark, root, "users")


def snapshot_users_papers(spark: SparkSession, root: str) -> DataFrame:
    return users_papers_export(read_table(spark, root, "users_papers"))


def snapshot_users_questions(spark: SparkSession, root: str) -> DataFrame:
    return users_questions_export(read_table(spark, root, "users_questions"), read_table(spark, root, "answers"))


def snapshot_taggings(spark: SparkSession, root: str) -> DataFrame:
    return taggings_export(read_table(spark, root, "taggings"), read_table(spark, root, "tags"))


SNAPSHOT_AS_OF_DATE = "2022-01-01"


def snapshot_as_of(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF_DATE) -> DataFrame:
    """Paper attempts as they stood on ``as_of`` (latest version among rows dated on or before it)."""
    return latest_as_of(read_table(spark, root, "users_papers"), as_of)


def active_papers(spark: SparkSession, root: str) -> DataFrame:
    """Papers whose latest version is not soft-deleted."""
    return live(latest_table(spark, root, "papers"))


# --- the same results stated in SQL (DuckDB, tables as views under their names), in aggregate-and-self-join
# form so it does not share the window formulation above. ------------------------------------------


def latest_sql(table: str) -> str:
    """SQL for the latest version per id of ``table`` (NULL ids form one group)."""
    return (f"(SELECT {table}.* FROM {table} JOIN (SELECT id, max(sync_id) AS _s FROM {table} GROUP BY id) _l "
            f"ON {table}.sync_id = _l._s)")


LATEST_ANSWERS_SQL = f"SELECT * FROM {latest_sql('answers')}"
LATEST_USERS_SQL = f"SELECT * FROM {latest_sql('users')}"
USERS_PAPERS_EXPORT_SQL = f"""
SELECT id, score, accumulate_score, status, teacher_id, answered_count, user_id, paper_id, deleted_at, updated_at,
       CASE WHEN json_valid(meta) AND json_type(meta) = 'OBJECT' THEN CAST(json_extract(meta, '$.progress') AS VARCHAR)
       END AS progress
FROM {latest_sql('users_papers')}
"""
USERS_QUESTIONS_EXPORT_SQL = f"""
SELECT uq.*, a.writing FROM {latest_sql('users_questions')} uq JOIN {latest_sql('answers')} a ON uq.answer_id = a.id
"""
TAGGINGS_EXPORT_SQL = f"""
SELECT tg.*, t.name FROM {latest_sql('taggings')} tg JOIN {latest_sql('tags')} t ON tg.tag_id = t.id
"""
SNAPSHOT_AS_OF_SQL = f"""
SELECT up.* FROM users_papers up JOIN (
  SELECT id, max(sync_id) AS _s FROM users_papers WHERE updated_at <= DATE '{SNAPSHOT_AS_OF_DATE}' GROUP BY id
) l ON up.sync_id = l._s
"""
ACTIVE_PAPERS_SQL = f"SELECT * FROM {latest_sql('papers')} WHERE deleted_at IS NULL"
