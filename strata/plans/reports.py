"""Reports over the latest snapshots: per-paper, per-question, per-teacher and per-school summaries.

All of them aggregate with built-in functions, so Spark combines partial aggregates on
the map side before the shuffle; one hot key (a demo user, a popular paper) becomes a
single partial row per map task instead of a hot reduce partition.  Distinct counts
shuffle on (key, value) pairs first, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import WHITE_SPACE, json_member_kind, stripped
from strata.operators.sequence import with_neighbour
from strata.operators.snapshot import latest
from strata.plans.snapshots import latest_sql as _l
from strata.schemas import LOG_TABLES
from strata.session import accept_repeated_members
from strata.sources.tables import read_table


def _latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    return latest(read_table(spark, root, name))


def exact_mean(c: str):
    """Mean as exact sum over count: the integer or decimal sum is exact, so the result does not
    depend on how rows were partitioned, unlike a running sum of doubles.  NULL when no value."""
    return F.sum(c).cast("double") / F.count(c).cast("double")


def paper_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per paper: attempts, distinct students, scored attempts and the mean, min and max score."""
    up = _latest(spark, root, "users_papers").where(F.col("paper_id").isNotNull())
    return up.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("user_id").alias("students"),
        F.count("score").alias("scored"),
        exact_mean("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


PAPER_SCORE_SUMMARY_SQL = f"""
SELECT paper_id, count(*) AS attempts, count(DISTINCT user_id) AS students, count(score) AS scored,
       CAST(sum(score) AS DOUBLE) / count(score) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM {_l('users_papers')} WHERE paper_id IS NOT NULL GROUP BY paper_id
"""


def question_response_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per question: responses, distinct responders, scored responses, mean score and the share scoring zero."""
    uq = _latest(spark, root, "users_questions").where(F.col("question_id").isNotNull())
    scored = F.count("score")
    return uq.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("user_id").alias("students"),
        scored.alias("scored"),
        exact_mean("score").alias("mean_score"),
        (F.count(F.when(F.col("score") == 0, 1)) / F.when(scored > 0, scored)).cast("double").alias("zero_share"),
    )


QUESTION_RESPONSE_STATS_SQL = f"""
SELECT question_id, count(*) AS responses, count(DISTINCT user_id) AS students, count(score) AS scored,
       CAST(sum(score) AS DOUBLE) / count(score) AS mean_score,
       CASE WHEN count(score) > 0 THEN count(CASE WHEN score = 0 THEN 1 END) / count(score) END AS zero_share
FROM {_l('users_questions')} WHERE question_id IS NOT NULL GROUP BY question_id
"""


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day: current responses and distinct responding users."""
    uq = _latest(spark, root, "users_questions").where(F.col("created_at").isNotNull())
    return uq.groupBy(F.col("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("user_id").alias("active_users")
    )


DAILY_ACTIVITY_SQL = f"""
SELECT created_at AS day, count(*) AS responses, count(DISTINCT user_id) AS active_users
FROM {_l('users_questions')} WHERE created_at IS NOT NULL GROUP BY created_at
"""


def teacher_marking_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per marking teacher: marked attempts, median and maximum days from submission to correction.

    The exact median keeps a value -> count map per group, bounded by the number of
    distinct day differences, so a busy teacher does not grow the aggregation buffer.
    """
    up = _latest(spark, root, "users_papers").where(
        F.col("teacher_id").isNotNull() & F.col("submited_at").isNotNull() & F.col("corrected_at").isNotNull()
    )
    days = F.datediff("corrected_at", "submited_at")
    return up.groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("marked"),
        F.median(days).cast("double").alias("median_days"),
        F.max(days).cast("int").alias("max_days"),
    )


TEACHER_MARKING_TURNAROUND_SQL = f"""
SELECT teacher_id, count(*) AS marked, median(corrected_at - submited_at)::DOUBLE AS median_days,
       max(corrected_at - submited_at)::INT AS max_days
FROM {_l('users_papers')}
WHERE teacher_id IS NOT NULL AND submited_at IS NOT NULL AND corrected_at IS NOT NULL GROUP BY teacher_id
"""


def progress_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per paper and shape of the JSON ``progress`` member of ``meta``: the number of current attempts."""
    accept_repeated_members(spark)
    up = _latest(spark, root, "users_papers").where(F.col("paper_id").isNotNull())
    return up.groupBy("paper_id", json_member_kind("meta", "progress").alias("progress_kind")).agg(
        F.count(F.lit(1)).alias("attempts")
    )


def tag_count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored tagging counter of each tag against the number of current taggings that use it."""
    tags = _latest(spark, root, "tags").where(F.col("id").isNotNull())
    used = _latest(spark, root, "taggings").groupBy("tag_id").agg(F.count(F.lit(1)).alias("actual"))
    joined = tags.join(used, tags["id"] == used["tag_id"], "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return joined.select(
        tags["id"].alias("tag_id"), "name", F.col("tagging_count").alias("stored"), actual.alias("actual"),
        (actual - F.col("tagging_count")).cast("bigint").alias("diff"),
    )


TAG_COUNT_RECONCILE_SQL = f"""
SELECT t.id AS tag_id, t.name, t.tagging_count AS stored, coalesce(u.n, 0) AS actual,
       coalesce(u.n, 0) - t.tagging_count AS diff
FROM {_l('tags')} t LEFT JOIN (SELECT tag_id, count(*) AS n FROM {_l('taggings')} GROUP BY tag_id) u ON u.tag_id = t.id
WHERE t.id IS NOT NULL
"""

SOFT_DELETE_TABLES = ("papers", "questions", "answers", "users_questions", "users_papers")


def soft_deleted_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per table with soft deletes: current rows and how many of them are marked deleted."""
    parts = [
        _latest(spark, root, t).agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("current_rows"),
            F.count("deleted_at").alias("deleted_rows"),
        )
        for t in SOFT_DELETE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


SOFT_DELETED_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS current_rows, count(deleted_at) AS deleted_rows FROM {_l(t)}"
    for t in SOFT_DELETE_TABLES
)


def email_key(c: str = "email"):
    """An email compared without case and surrounding white space."""
    return F.lower(stripped(c))


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current users sharing an email once case and surrounding white space are ignored."""
    users = _latest(spark, root, "users").where(F.col("id").isNotNull())
    keyed = users.select(email_key().alias("email_key"), F.col("id").alias("user_id")).where(
        F.col("email_key").isNotNull() & (F.col("email_key") != "")
    ).distinct()
    shared = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("email_key")
    return keyed.join(shared, "email_key", "left_semi")


DUPLICATE_EMAILS_SQL = f"""
WITH k AS (
  SELECT DISTINCT lower(regexp_replace(email, '^{WHITE_SPACE}|{WHITE_SPACE}$', '', 'g')) AS email_key, id AS user_id
  FROM {_l('users')} WHERE id IS NOT NULL
)
SELECT email_key, user_id FROM k WHERE email_key IS NOT NULL AND email_key <> ''
  AND email_key IN (SELECT email_key FROM k GROUP BY email_key HAVING count(*) >= 2)
"""


def school_enrollment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per current school: distinct current students (role 0) and teachers (role 1)."""
    schools = _latest(spark, root, "schools").where(F.col("id").isNotNull())
    members = _latest(spark, root, "school_users").groupBy("school_id").agg(
        F.countDistinct(F.when(F.col("role") == 0, F.col("user_id"))).alias("students"),
        F.countDistinct(F.when(F.col("role") == 1, F.col("user_id"))).alias("teachers"),
    )
    joined = schools.join(members, schools["id"] == members["school_id"], "left")
    return joined.select(
        schools["id"].alias("school_id"), "name", "region",
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.coalesce("teachers", F.lit(0)).cast("bigint").alias("teachers"),
    )


SCHOOL_ENROLLMENT_COUNTS_SQL = f"""
SELECT s.id AS school_id, s.name, s.region, coalesce(m.students, 0) AS students, coalesce(m.teachers, 0) AS teachers
FROM {_l('schools')} s LEFT JOIN (
  SELECT school_id, count(DISTINCT CASE WHEN role = 0 THEN user_id END) AS students,
         count(DISTINCT CASE WHEN role = 1 THEN user_id END) AS teachers
  FROM {_l('school_users')} GROUP BY school_id
) m ON m.school_id = s.id WHERE s.id IS NOT NULL
"""

PROFILE_FIELDS = ("email", "name", "phone", "promote_activated", "school", "school_region", "grade",
                  "career", "industry", "banbie", "remark")


def user_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Profile fields that changed between consecutive versions of each user, with old and new text.

    The previous version comes from ``with_neighbour`` (a join on a global (id, sync_id)
    sequence), not a per-id window, so a user with a huge history is not one task.
    """
    users = read_table(spark, root, "users").where(F.col("id").isNotNull()).select(
        "id", "sync_id", *[F.col(f).cast("string").alias(f) for f in PROFILE_FIELDS])
    paired = with_neighbour(users, "id", "sync_id", list(PROFILE_FIELDS), -1, "old_").where("old_exists")
    changes = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"), F.col(f).alias("new_value"),
                 (~F.col(f"old_{f}").eqNullSafe(F.col(f))).alias("changed"))
        for f in PROFILE_FIELDS
    ])
    exploded = paired.select("id", "sync_id", F.explode(changes).alias("c")).where("c.changed")
    return exploded.select("id", "sync_id", "c.field", "c.old_value", "c.new_value")


USER_FIELD_CHANGES_SQL = f"""
WITH v AS (
  SELECT *, lag(sync_id) OVER w AS _prev, {", ".join(f"lag({f}) OVER w AS old_{f}" for f in PROFILE_FIELDS)}
  FROM users WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY sync_id)
)
{" UNION ALL ".join(
    f"SELECT id, sync_id, '{f}' AS field, CAST(old_{f} AS VARCHAR) AS old_value, CAST({f} AS VARCHAR) AS new_value "
    f"FROM v WHERE _prev IS NOT NULL AND old_{f} IS DISTINCT FROM {f}"
    for f in PROFILE_FIELDS)}
"""


def users_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every user version in sync order: the next version's sync_id, and whether it is current.

    The next version comes from a join on a global (id, sync_id) sequence rather than a
    per-id window, so one id with a very long history does not become one task.
    """
    users = read_table(spark, root, "users").where(F.col("id").isNotNull()).select(
        "id", "sync_id", "email", "name", "updated_at")
    paired = with_neighbour(users, "id", "sync_id", ["sync_id"], 1, "next_")
    return paired.select(
        "id", "sync_id", F.col("next_sync_id"), (~F.col("next_exists")).alias("is_current"),
        "email", "name", "updated_at",
    )


USERS_HISTORY_INTERVALS_SQL = """
SELECT id, sync_id, lead(sync_id) OVER (PARTITION BY id ORDER BY sync_id) AS next_sync_id,
       lead(sync_id) OVER (PARTITION BY id ORDER BY sync_id) IS NULL AS is_current, email, name, updated_at
FROM users WHERE id IS NOT NULL
"""


def answered_count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored answered_count of each current attempt against its number of current responses."""
    attempts = _latest(spark, root, "users_papers").where(F.col("id").isNotNull())
    counts = _latest(spark, root, "users_questions").groupBy("users_paper_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = attempts.join(counts, attempts["id"] == counts["users_paper_id"], "left")
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        attempts["id"].alias("attempt_id"), F.col("answered_count").alias("stored"), actual.alias("actual"),
        (actual - F.col("answered_count")).cast("bigint").alias("diff"),
    )


ANSWERED_COUNT_RECONCILE_SQL = f"""
SELECT a.id AS attempt_id, a.answered_count AS stored, coalesce(r.n, 0) AS actual,
       coalesce(r.n, 0) - a.answered_count AS diff
FROM {_l('users_papers')} a
LEFT JOIN (SELECT users_paper_id, count(*) AS n FROM {_l('users_questions')} GROUP BY users_paper_id) r
  ON r.users_paper_id = a.id
WHERE a.id IS NOT NULL
"""


def paper_question_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per paper: current questions, those with full marks set, and the sum of full marks."""
    q = _latest(spark, root, "questions").where(F.col("paper_id").isNotNull())
    return q.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("questions"), F.count("score").alias("scored_questions"),
        F.sum("score").cast("bigint").alias("total_score"),
    )


PAPER_QUESTION_TOTALS_SQL = f"""
SELECT paper_id, count(*) AS questions, count(score) AS scored_questions, sum(score) AS total_score
FROM {_l('questions')} WHERE paper_id IS NOT NULL GROUP BY paper_id
"""


def paper_score_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each current attempt within its paper by score, highest first (ties share a rank).

    A paper can hold a large share of all attempts, so no window runs over a paper's
    attempts.  Attempts are first counted per (paper, score) with a map-side combine;
    the window then runs over distinct scores of a paper, a domain bounded by the
    score scale; the rank joins back on (paper, score).
    """
    up = _latest(spark, root, "users_papers").where(
        F.col("id").isNotNull() & F.col("paper_id").isNotNull() & F.col("score").isNotNull()
    )
    per_score = up.groupBy("paper_id", "score").agg(F.count(F.lit(1)).alias("_n"))
    higher = F.sum("_n").over(
        Window.partitionBy("paper_id").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_score.select("paper_id", "score", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("rank"))
    return up.join(ranks, ["paper_id", "score"]).select(
        "paper_id", F.col("id").alias("attempt_id"), "user_id", "score", "rank"
    )


PAPER_SCORE_RANKING_SQL = f"""
SELECT paper_id, id AS attempt_id, user_id, score, CAST(rank() OVER (PARTITION BY paper_id ORDER BY score DESC) AS INT)
FROM {_l('users_papers')} WHERE id IS NOT NULL AND paper_id IS NOT NULL AND score IS NOT NULL
"""

TOP_ACTIVE_LIMIT = 100


def top_active_students(spark: SparkSession, root: str, k: int = TOP_ACTIVE_LIMIT) -> DataFrame:
    """The ``k`` most active students by current responses, keeping every user tied at the cut.

    Counting per user combines map-side, and each task passes on only the users who can still be among the ``k``.
    """
    counts = (_latest(spark, root, "users_questions").where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("responses")))
    rank = F.rank().over(Window.orderBy(F.desc("responses")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


TOP_ACTIVE_STUDENTS_SQL = f"""
SELECT * FROM (
  SELECT user_id, count(*) AS responses, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM {_l('users_questions')} WHERE user_id IS NOT NULL GROUP BY user_id
) WHERE rank <= {TOP_ACTIVE_LIMIT}
"""


def version_churn_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per version log: rows, distinct ids, replays (repeats of an earlier version's content) and max versions per id."""
    parts = []
    for t in LOG_TABLES:
        log = read_table(spark, root, t)
        content = [c for c in log.columns if c != "sync_id"]
        # Each group of equal content (NULL equal to NULL) holds one original and n-1 replays.
        # Rows are grouped by a SHA-256 of their canonical JSON, so long text columns are
        # not shuffled; NULL members are omitted, which keeps NULL equal to NULL.
        fingerprint = F.sha2(F.to_json(F.struct(*content)), 256)
        replays = log.groupBy(fingerprint.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum(F.col("_n") - 1).alias("replays"))
        per_id = log.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_v")).agg(
            F.count(F.lit(1)).alias("ids"), F.max("_v").alias("max_versions"))
        rows = log.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(rows.crossJoin(per_id).crossJoin(replays).select(
            F.lit(t).alias("table_name"), "rows", "ids",
            F.coalesce(F.col("replays"), F.lit(0)).cast("bigint").alias("replays"),
            F.col("max_versions").cast("bigint").alias("max_versions"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _churn_sql(t: str) -> str:
    return (f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
            f"(SELECT count(DISTINCT id) FROM {t}) AS ids, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sync_id) FROM {t})) "
            f"AS replays, (SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE id IS NOT NULL GROUP BY id)) "
            f"AS max_versions")


VERSION_CHURN_STATS_SQL = " UNION ALL ".join(_churn_sql(t) for t in LOG_TABLES)

PROGRESS_DISTRIBUTION_SQL = f"""
SELECT paper_id,
  CASE WHEN meta IS NULL OR NOT json_valid(meta) OR json_type(meta) <> 'OBJECT' THEN 'invalid'
       WHEN json_type(meta, '$.progress') IS NULL THEN 'missing'
       WHEN json_type(meta, '$.progress') = 'NULL' THEN 'null'
       WHEN json_type(meta, '$.progress') = 'VARCHAR' THEN 'string'
       WHEN json_type(meta, '$.progress') = 'OBJECT' THEN 'object'
       WHEN json_type(meta, '$.progress') = 'ARRAY' THEN 'array'
       WHEN json_type(meta, '$.progress') = 'BOOLEAN' THEN 'boolean'
       ELSE 'number' END AS progress_kind,
  count(*) AS attempts
FROM {_l('users_papers')} WHERE paper_id IS NOT NULL GROUP BY ALL
"""
