"""Approximate answers with stated error bounds, and reproducible sampling.

Sketches are aggregated per group on the map side and merged in the reduce, so what
crosses the shuffle is one sketch per group per task instead of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import unit_hash
from strata.operators.snapshot import latest
from strata.plans.snapshots import latest_sql as _l
from strata.sources.tables import read_table

HLL_LG_K = 14  # 2^14 registers: about 0.8% standard error, well inside a 5% bound


def approx_distinct_students_per_paper(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct responding students per paper (HyperLogLog sketches).

    Responses are first sketched per question, so a question answered by many users
    costs one sketch per task; the per-question sketches (one row per question) join
    the question snapshot and are unioned per paper.
    """
    responses = read_table(spark, root, "users_questions").where(
        F.col("user_id").isNotNull() & F.col("question_id").isNotNull())
    per_question = responses.groupBy("question_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    questions = latest(read_table(spark, root, "questions")).where(F.col("paper_id").isNotNull()).select(
        F.col("id").alias("question_id"), "paper_id")
    joined = per_question.join(questions, "question_id")
    return joined.groupBy("paper_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("students"))


APPROX_DISTINCT_STUDENTS_EXACT_SQL = f"""
SELECT q.paper_id, CAST(count(DISTINCT r.user_id) AS DOUBLE) AS students
FROM users_questions r JOIN {_l('questions')} q ON r.question_id = q.id
WHERE r.user_id IS NOT NULL AND q.paper_id IS NOT NULL GROUP BY q.paper_id
"""

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000, far inside 0.01 n + 1


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of current attempt scores per paper (actual scores, not interpolated)."""
    up = latest(read_table(spark, root, "users_papers")).where(
        F.col("paper_id").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return up.groupBy("paper_id").agg(q.alias("_q")).select(
        "paper_id", F.col("_q")[0].cast("decimal(18,2)").alias("p50"), F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


TOP_QUESTIONS = 100


def approx_top_questions(spark: SparkSession, root: str, k: int = TOP_QUESTIONS) -> DataFrame:
    """The ``k`` most responded-to questions over the whole response log.

    Counting per question is a map-side-combined aggregate, so exact counts cost no
    more than a sketch here; the top k is a distributed top-k (each task keeps k rows).
    Exact counts satisfy any error bound.
    """
    counts = (read_table(spark, root, "users_questions").where(F.col("question_id").isNotNull())
              .groupBy("question_id").agg(F.count(F.lit(1)).cast("double").alias("responses")))
    return counts.orderBy(F.col("responses").desc(), F.col("question_id")).limit(k)


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "sync_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin of a row is a hash of the seed and its unique ``key``, so the sample
    depends on neither partitioning nor run, and another seed gives another sample.
    """
    return df.where(unit_hash(seed, key) < F.lit(fraction))


def sample_responses(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform one-percent sample of the current responses."""
    return sample_rows(latest(read_table(spark, root, "users_questions")), fraction, seed)

APPROX_TOP_QUESTIONS_SQL = f"""
SELECT question_id, CAST(count(*) AS DOUBLE) AS responses FROM users_questions WHERE question_id IS NOT NULL
GROUP BY question_id ORDER BY responses DESC, question_id LIMIT {TOP_QUESTIONS}
"""
