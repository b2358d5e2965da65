"""Analyses of how students learn and how questions, tags and answers are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import WHITE_SPACE
from strata.operators.as_of import with_version_as_of
from strata.operators.json_shape import json_shape
from strata.operators.snapshot import latest
from strata.plans import education as edu
from strata.plans.graph_jobs import merge_concepts
from strata.operators.graph import Graph
from strata.plans.hierarchy import filed_rows, load_bank_nodes
from strata.plans.snapshots import latest_sql, latest_table, users_questions_export
from strata.sources.tables import read_table


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """For every two tags that some current question carries both of, the number of such questions.

    Candidates for merging stand out: tags that nearly always go together, or whose names differ only in case.
    """
    questions = latest_table(spark, root, "questions").select(F.col("id").alias("question")).where("question is not null")
    tags = latest_table(spark, root, "tags").select(F.col("id").alias("tag"), "name").where("tag is not null")
    carried = latest_table(spark, root, "taggings").where("taggable_type = 'Question'").select(
        F.col("taggable_id").alias("question"), F.col("tag_id").alias("tag")).distinct()
    carried = carried.join(questions, "question", "left_semi").join(tags, "tag", "left_semi")
    # A question has few tags, so its pairs are few.
    pairs = carried.withColumnRenamed("tag", "tag_a").join(carried.withColumnRenamed("tag", "tag_b"), "question").where(
        "tag_a < tag_b").groupBy("tag_a", "tag_b").agg(F.count("*").alias("questions"))
    return pairs.join(tags.toDF("tag_a", "name_a"), "tag_a").join(tags.toDF("tag_b", "name_b"), "tag_b").select(
        "tag_a", "tag_b", "name_a", "name_b", "questions")


def answer_rewrites(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose written answer was changed after the attempt had been marked, with the text before and after."""
    versions = Window.partitionBy("id").orderBy("sync_id")
    answers = read_table(spark, root, "answers").where("id is not null").select(
        F.col("id").alias("answer_id"), F.col("sync_id").alias("answer_sync_id"), F.col("updated_at").alias("rewritten_at"),
        F.lag("writing").over(versions).alias("old_writing"), F.col("writing").alias("new_writing"),
        F.row_number().over(versions).alias("version"))
    rewrites = answers.where((F.col("version") > 1) & ~F.col("old_writing").eqNullSafe(F.col("new_writing"))).drop("version")
    marked = latest_table(spark, root, "users_papers").where("id is not null and corrected_at is not null").select(
        F.col("id").alias("users_paper_id"), "corrected_at")
    responses = latest_table(spark, root, "users_questions").where("id is not null").select(
        F.col("id").alias("response_id"), "answer_id", "users_paper_id")
    return responses.join(marked, "users_paper_id").join(rewrites, "answer_id").where("rewritten_at > corrected_at").select(
        "response_id", "answer_id", "answer_sync_id", "corrected_at", "rewritten_at", "old_writing", "new_writing")


def copied_answers(spark: SparkSession, root: str) -> DataFrame:
    """Responses of different students to one question with the same written answer, white space apart."""
    rows = users_questions_export(read_table(spark, root, "users_questions"), read_table(spark, root, "answers"))
    rows = rows.where("id is not null and user_id is not null and question_id is not null and writing is not null")
    text = F.regexp_replace("writing", WHITE_SPACE, "")
    rows = rows.where(text != "").select("question_id", F.col("id").alias("response_id"), "user_id", F.sha2(text, 256).alias("text"))
    groups = rows.groupBy("question_id", "text").agg(F.min("response_id").alias("group_id"),
                                                     F.countDistinct("user_id").alias("students"))
    return rows.join(groups.where("students > 1"), ["question_id", "text"]).select(
        "question_id", "response_id", "user_id", "group_id", "students")


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Students still active, by the month of their first response and the months since."""
    active = latest_table(spark, root, "users_questions").where("user_id is not null and created_at is not null").select(
        "user_id", F.trunc("created_at", "month").alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_users"))
    months = active.join(first, "user_id").groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return months.join(sizes, "cohort").select("cohort", since.cast("int").alias("months_since"), "active_users", "cohort_users",
                                               (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def question_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """How well each question tells strong from weak students: its scores' correlation with the rest of the attempt."""
    rows = latest_table(spark, root, "users_questions").where(
        "question_id is not null and users_paper_id is not null and score is not null").select(
        "question_id", "users_paper_id", F.col("score").cast("long").alias("score"))
    attempts = rows.groupBy("users_paper_id").agg(F.sum("score").alias("total"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(attempts, "users_paper_id").withColumn("rest", F.col("total") - F.col("score"))
    spread = F.stddev_pop("score") * F.stddev_pop("rest")
    return rows.groupBy("question_id").agg(F.count("*").alias("responses"),
                                           F.try_divide(F.covar_pop("score", "rest"), spread).alias("discrimination"))


def student_concept_mastery(spark: SparkSession, root: str) -> DataFrame:
    """The share of available marks that each student earned on exam questions of each concept.

    The concept of a question is the one that the graph links it to.
    """
    src = edu.Sources.read(spark, root)
    graph = load_bank_nodes(edu.load_questions(edu.load_papers(Graph(), src), src), read_table(spark, root, "question_bank"))
    concepts = merge_concepts(graph).edges["has_concept"].select(F.col("src").alias("vid"), F.col("dst_key").alias("concept"))
    marks = graph.nodes["Question"].where("paper_id is not null").select(
        "vid", F.col("id").cast("long").alias("question_id"), F.col("score").cast("long").alias("marks"))
    questions = marks.where("marks > 0").join(concepts, "vid").drop("vid")
    responses = latest(read_table(spark, root, "users_questions")).where("user_id is not null and score is not null")
    return responses.select("user_id", "question_id", "score").join(questions, "question_id").groupBy("user_id", "concept").agg(
        F.count("*").alias("responses"), F.sum("score").cast("long").alias("earned"), F.sum("marks").alias("available")).withColumn(
        "mastery", F.col("earned") / F.col("available"))


def practice_plan(spark: SparkSession, root: str, questions: int = 5) -> DataFrame:
    """Up to ``questions`` questions of the question bank for every student, on the concept that the student masters least.

    Of equally weak concepts, the one with more marks at stake counts, then the first by name.
    """
    mastery = student_concept_mastery(spark, root)
    weakest = mastery.groupBy("user_id").agg(
        F.min(F.struct("mastery", (-F.col("available")).alias("stake"), "concept")).alias("weakest")).select(
        "user_id", "weakest.concept", "weakest.mastery")
    filed = filed_rows(read_table(spark, root, "question_bank")).select(F.col("kp").alias("concept"), F.col("id").alias("question_id"))
    order = Window.partitionBy("concept").orderBy(F.xxhash64("question_id"), "question_id")
    chosen = filed.distinct().withColumn("position", F.row_number().over(order)).where(F.col("position") <= questions)
    return weakest.join(chosen, "concept").select("user_id", "position", "concept", "mastery", "question_id")


PROFILE = ("school", "school_region", "grade", "banbie")


def attempt_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted attempt with the student's school, region, grade and class as they stood on the day of submission."""
    attempts = latest_table(spark, root, "users_papers").where("submited_at is not null").select("id", "user_id", "submited_at")
    users = read_table(spark, root, "users")
    found = with_version_as_of(attempts, users, "user_id", "submited_at", "id", "updated_at", "sync_id", ["sync_id", *PROFILE], "profile")
    return found.select("id", "user_id", "submited_at", F.col("profile.sync_id").alias("profile_sync_id"), *[f"profile.{c}" for c in PROFILE])


ATTEMPT_PROFILES_SQL = f"""
SELECT a.id, a.user_id, a.submited_at, p.sync_id AS profile_sync_id, p.school, p.school_region, p.grade, p.banbie
FROM {latest_sql('users_papers')} a LEFT JOIN (
  SELECT a.sync_id AS attempt, u.*, row_number() OVER (PARTITION BY a.sync_id ORDER BY u.updated_at DESC, u.sync_id DESC) AS place
  FROM {latest_sql('users_papers')} a JOIN users u ON u.id = a.user_id AND u.updated_at <= a.submited_at
) p ON p.attempt = a.sync_id AND p.place = 1
WHERE a.submited_at IS NOT NULL
"""


def meta_shape(spark: SparkSession, root: str) -> DataFrame:
    """Every field in the attempts' JSON ``meta``, old versions included, with its types and the number of rows that have it."""
    return json_shape(read_table(spark, root, "users_papers"), "meta", "sync_id")
