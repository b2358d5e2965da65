"""How students do on the questions of the bank, through the exam questions that were taken from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sequence import sequenced
from strata.plans.graph_jobs import NODES_QUESTION_SQL, nodes_question
from strata.plans.hierarchy import FILED_SQL, LEVELS, filed_rows
from strata.plans.snapshots import latest_sql, latest_table
from strata.session import fresh_dir
from strata.sources.tables import read_table

GRADES = 5


def scored_responses(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, question_id, bank_id, score, marks)`` for every current response to an exam question taken from the bank.

    ``marks`` is the full score of the question; questions without any are left out.
    """
    marks = nodes_question(spark, root).select(F.col("id").cast("bigint").alias("question_id"), F.col("score").cast("bigint").alias("marks"))
    links = read_table(spark, root, "question_links").where("bank_id is not null")
    responses = latest_table(spark, root, "users_questions").where("score is not null").select("user_id", "question_id", "score")
    return responses.join(marks.where("marks > 0").distinct().join(links, "question_id"), "question_id")


def difficulty_regrade(spark: SparkSession, root: str) -> DataFrame:
    """The bank's questions graded anew, from 1 (easiest) to 5, by the share of marks earned, next to their stated difficulties."""
    bank = read_table(spark, root, "question_bank").where("id is not null").groupBy(F.col("id").alias("bank_id")).agg(
        F.array_sort(F.collect_set("difficulty")).alias("stated"))
    # Counted by exam question first, so that a question with very many responses is added up where they are read.
    questions = scored_responses(spark, root).groupBy("bank_id", "question_id").agg(
        F.count("*").alias("responses"), F.sum("score").alias("earned"), F.sum("marks").alias("available"))
    success = questions.groupBy("bank_id").agg(
        F.count("*").alias("exam_questions"), F.sum("responses").alias("responses"),
        (F.sum("earned") / F.sum("available")).alias("success")).join(bank, "bank_id")
    path = fresh_dir(spark, "regrade")
    with sequenced(success.withColumn("failure", -F.col("success")), ["failure", "bank_id"], "place") as ranked:
        ranked.write.parquet(path)
    ranked = spark.read.parquet(path)
    level = F.floor((F.col("place") - 1) * GRADES / F.lit(ranked.count())) + 1
    return ranked.select("bank_id", "stated", "exam_questions", "responses", "success", level.cast("int").alias("level"))


def school_syllabus_report(spark: SparkSession, root: str) -> DataFrame:
    """Where in the syllabus, from textbook down to concept, the students of each school lose marks.

    A response counts once for a school and a place, however many memberships or catalogue lines lead there.
    """
    filed = filed_rows(read_table(spark, root, "question_bank"))
    levels = zip(LEVELS, ("tb", "ch", "sc", "kp"), strict=True)
    places = filed.select(F.col("id").alias("bank_id"), F.explode(F.array(
        *[F.struct(F.lit(label).alias("level"), F.col(c).alias("name")) for label, c in levels])).alias("place")).distinct()
    schools = latest_table(spark, root, "school_users").where("role = 0 and school_id is not null").select("user_id", "school_id").distinct()
    # A student's responses to one bank question always count together, so they are added up before they are multiplied.
    totals = scored_responses(spark, root).groupBy("user_id", "bank_id").agg(
        F.count("*").alias("responses"), F.sum("score").alias("earned"), F.sum("marks").alias("available"))
    students = totals.join(schools, "user_id").join(places, "bank_id").groupBy("school_id", "place", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("responses", "earned", "available")])
    report = students.groupBy("school_id", "place").agg(
        F.count("*").alias("students"), *[F.sum(c).alias(c) for c in ("responses", "earned", "available")])
    return report.select("school_id", "place.*", "students", "responses", "earned", "available",
                         (F.col("earned") / F.col("available")).alias("mastery"))


# --- the same results stated in SQL (DuckDB), used by the tests ------------------------------------------

_RESPONSES = f"""(
  SELECT r.sync_id, r.user_id, r.question_id, k.bank_id, r.score, CAST(q.score AS BIGINT) AS marks
  FROM {latest_sql('users_questions')} r JOIN ({NODES_QUESTION_SQL}) q ON CAST(q.id AS BIGINT) = r.question_id
  JOIN question_links k ON k.question_id = r.question_id
  WHERE r.score IS NOT NULL AND CAST(q.score AS BIGINT) > 0
)"""
DIFFICULTY_REGRADE_SQL = f"""
WITH s AS (
  SELECT bank_id, count(DISTINCT question_id) AS exam_questions, count(*) AS responses, sum(score) / sum(marks) AS success
  FROM {_RESPONSES} WHERE bank_id IN (SELECT id FROM question_bank WHERE id IS NOT NULL) GROUP BY bank_id
)
SELECT bank_id, coalesce((SELECT list_sort(list(DISTINCT difficulty)) FROM question_bank b WHERE b.id = s.bank_id AND difficulty IS NOT NULL), [])
       AS stated, exam_questions, responses, success,
       CAST(1 + 5 * (row_number() OVER (ORDER BY success DESC, bank_id) - 1) // count(*) OVER () AS INTEGER) AS level
FROM s
"""
SCHOOL_SYLLABUS_REPORT_SQL = f"""
WITH f AS {FILED_SQL},
places AS (SELECT id, 'TextBook' AS level, tb AS name FROM f UNION SELECT id, 'Chapter', ch FROM f
           UNION SELECT id, 'SubChapter', sc FROM f UNION SELECT id, 'Concept', kp FROM f),
schools AS (SELECT DISTINCT user_id, school_id FROM {latest_sql('school_users')} WHERE role = 0 AND school_id IS NOT NULL)
SELECT school_id, level, name, count(DISTINCT r.user_id) AS students, count(*) AS responses, CAST(sum(score) AS BIGINT) AS earned,
       CAST(sum(marks) AS BIGINT) AS available, sum(score) / sum(marks) AS mastery
FROM {_RESPONSES} r JOIN schools s ON s.user_id = r.user_id JOIN places p ON p.id = r.bank_id
GROUP BY school_id, level, name
"""
