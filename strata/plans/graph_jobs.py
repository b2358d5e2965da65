"""Graph element jobs: each builds the part of the education graph it needs and returns its elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.draws import weighted_draws
from strata.operators.graph import Direct, Graph, Known, merge_edges
from strata.plans import education as edu
from strata.plans.hierarchy import ASSIGNMENT_SEED, FILED_SQL, assign_concepts, load_bank, load_bank_nodes
from strata.session import fresh_dir
from strata.sources.graph_store import GraphStore
from strata.sources.tables import read_table
from strata.plans.snapshots import latest_sql as _l


def _graph(spark: SparkSession, root: str, *loads) -> Graph:
    src = edu.Sources.read(spark, root)
    graph = Graph()
    for load in loads:
        graph = load(graph, src)
    return graph


def nodes_user(spark: SparkSession, root: str) -> DataFrame:
    """User nodes {id, name, email} of the latest users; a NULL name becomes ''."""
    return edu.node_props(_graph(spark, root, edu.load_users), "User", edu.USER_PROPS)


def nodes_school(spark: SparkSession, root: str) -> DataFrame:
    return edu.node_props(_graph(spark, root, edu.load_schools), "School", edu.SCHOOL_PROPS)


def nodes_paper(spark: SparkSession, root: str) -> DataFrame:
    return edu.node_props(_graph(spark, root, edu.load_papers), "Paper", edu.PAPER_PROPS)


def nodes_question(spark: SparkSession, root: str) -> DataFrame:
    graph = _graph(spark, root, edu.load_papers, edu.load_questions)
    return edu.node_props(graph, "Question", edu.QUESTION_PROPS)


def nodes_tag(spark: SparkSession, root: str) -> DataFrame:
    return edu.node_props(_graph(spark, root, edu.load_tags), "Tag", edu.TAG_PROPS)


def edges_compose(spark: SparkSession, root: str) -> DataFrame:
    graph = _graph(spark, root, edu.load_papers, edu.load_questions)
    return edu.edge_view(graph, "compose", "question_id", "paper_id", ())


def edges_study_at(spark: SparkSession, root: str) -> DataFrame:
    graph = _graph(spark, root, edu.load_users, edu.load_schools, edu.load_study_at)
    return edu.edge_view(graph, "study_at", "user_id", "school_id", edu.STUDY_AT_PROPS)


def edges_takes(spark: SparkSession, root: str) -> DataFrame:
    graph = _graph(spark, root, edu.load_users, edu.load_papers, edu.load_takes)
    return edu.edge_view(graph, "takes", None, None, ("id", "user_id", "paper_id", "score", "accumulate_score",
                                                       "submited_at", "corrected_at", "teacher_id"))


def edges_answers(spark: SparkSession, root: str) -> DataFrame:
    graph = _graph(spark, root, edu.load_users, edu.load_papers, edu.load_questions, edu.load_answers)
    edges = graph.edges["answers"]
    return edges.select("id", F.col("src_key").alias("user_id"), F.col("dst_key").alias("question_id"),
                        "writing", "score")


def edges_has_tag(spark: SparkSession, root: str) -> DataFrame:
    graph = _graph(spark, root, edu.load_users, edu.load_schools, edu.load_papers, edu.load_questions,
                   edu.load_tags, edu.load_has_tag)
    edges = graph.edges["has_tag"]
    return edges.select(F.col("src_label").alias("taggable_type"), F.col("src_key").alias("taggable_id"),
                        F.col("dst_key").alias("tag_id"))


def region_attempts_students(spark: SparkSession, root: str) -> DataFrame:
    """Per school region: attempts (distinct takes edges) and students, walking User-takes and User-study_at.

    study_at is first reduced to distinct (user, region) pairs, so a user with many
    memberships in one region multiplies nothing; the distinct counts then shuffle on
    (region, value) pairs, which spreads a large region over many tasks.
    """
    graph = _graph(spark, root, edu.load_users, edu.load_schools, edu.load_study_at, edu.load_papers, edu.load_takes)
    schools = graph.nodes["School"].select(F.col("vid").alias("dst"), "region")
    user_region = graph.edges["study_at"].join(schools, "dst").select(F.col("src").alias("user"), "region").distinct()
    takes = graph.edges["takes"]
    # takes edges are undirected; the User end is whichever endpoint carries the User label.
    attempts = takes.select(
        F.when(F.col("src_label") == "User", F.col("src")).otherwise(F.col("dst")).alias("user"),
        F.col("id").alias("attempt"),
    )
    joined = attempts.join(user_region, "user")
    return joined.groupBy("region").agg(
        F.countDistinct("attempt").alias("attempts"), F.countDistinct("user").alias("students")
    )


def _question_keys(questions: DataFrame) -> DataFrame:
    """Question nodes with ``question_kind`` (exam or bank), ``question_id`` and ``key``."""
    kind = F.when(F.col("paper_id").isNotNull(), F.lit("exam")).otherwise(F.lit("bank"))
    return questions.select("vid", kind.alias("question_kind"), F.col("id").alias("question_id"),
                            F.concat(kind, F.lit(":"), "id").alias("key"))


def merge_concepts(graph: Graph, seed: str = ASSIGNMENT_SEED) -> Graph:
    """Merge a has_concept edge from every Question node to its seeded pseudo-random Concept."""
    concepts = graph.nodes["Concept"].select(F.col("name").alias("concept"))
    assigned = assign_concepts(_question_keys(graph.nodes["Question"]), concepts, seed)
    return merge_edges(graph, "has_concept", assigned, Known("Question", "vid", "question_id"),
                       Direct("Concept", ("name",), "concept", columns=("concept",)))


def concept_assignment(spark: SparkSession, root: str, seed: str = ASSIGNMENT_SEED, store_root: str | None = None) -> DataFrame:
    """Merge has_concept edges into the stored graph and list them: one Concept per exam and bank Question."""
    store = GraphStore(spark, store_root or fresh_dir(spark, "concepts"))
    src = edu.Sources.read(spark, root)
    graph = edu.load_questions(edu.load_papers(store.read(), src), src)
    store.write(load_bank_nodes(graph, read_table(spark, root, "question_bank")))
    store.write(merge_concepts(store.read(), seed))
    graph = store.read()
    edges = graph.edges["has_concept"].select(F.col("src").alias("vid"), F.col("dst_key").alias("concept"))
    return _question_keys(graph.nodes["Question"]).join(edges, "vid").select("question_kind", "question_id", "concept").distinct()


def concept_draws(spark: SparkSession, root: str, count: int = 3, seed: str = ASSIGNMENT_SEED, store_root: str | None = None) -> DataFrame:
    """Merge has_concept edges to ``count`` different random Concepts for every Question into the stored graph, and list them.

    A concept is drawn in proportion to its bank questions.  The edges carry the ``position`` of their draw.
    """
    store = GraphStore(spark, store_root or fresh_dir(spark, "draws"))
    src = edu.Sources.read(spark, root)
    graph = edu.load_questions(edu.load_papers(store.read(), src), src)
    store.write(load_bank(graph, read_table(spark, root, "question_bank")))
    graph = store.read()
    filed = graph.edges["questions"].select(F.col("src_key").alias("choice"))
    drawn = weighted_draws(_question_keys(graph.nodes["Question"]), filed, count, seed)
    store.write(merge_edges(graph, "has_concept", drawn, Known("Question", "vid", "question_id"),
                            Direct("Concept", ("name",), "choice", columns=("choice",)), props=("position",)))
    graph = store.read()
    edges = graph.edges["has_concept"].select(F.col("src").alias("vid"), "position", F.col("dst_key").alias("concept"))
    return _question_keys(graph.nodes["Question"]).join(edges, "vid").select(
        "question_kind", "question_id", "position", "concept").distinct()


# --- the same results stated in SQL (DuckDB), used by the tests --------------------------------------


NODES_USER_SQL = f"""
SELECT DISTINCT CAST(id AS VARCHAR) AS id, coalesce(name, '') AS name, email FROM {_l('users')}
WHERE id IS NOT NULL AND email IS NOT NULL
"""
NODES_SCHOOL_SQL = f"""
SELECT DISTINCT CAST(id AS VARCHAR) AS id, name, region FROM {_l('schools')}
WHERE id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
"""
_PAPERS = f"(SELECT DISTINCT CAST(id AS VARCHAR) AS id, description AS name FROM {_l('papers')} " \
          "WHERE id IS NOT NULL AND description IS NOT NULL)"
NODES_PAPER_SQL = f"SELECT * FROM {_PAPERS}"
_QUESTIONS = f"""(SELECT DISTINCT CAST(q.id AS VARCHAR) AS id, CAST(q.paper_id AS VARCHAR) AS paper_id, '' AS content,
       CAST(q.score AS VARCHAR) AS score
FROM {_l('questions')} q WHERE q.id IS NOT NULL AND q.score IS NOT NULL
  AND CAST(q.paper_id AS VARCHAR) IN (SELECT id FROM {_PAPERS}))"""
NODES_QUESTION_SQL = f"SELECT * FROM {_QUESTIONS}"
_TAGS = f"(SELECT DISTINCT CAST(id AS VARCHAR) AS id, name FROM {_l('tags')} WHERE id IS NOT NULL AND name IS NOT NULL)"
NODES_TAG_SQL = f"SELECT * FROM {_TAGS}"
EDGES_COMPOSE_SQL = f"SELECT id AS question_id, paper_id FROM {_QUESTIONS}"
_USERS = f"(SELECT DISTINCT CAST(id AS VARCHAR) AS id FROM {_l('users')} WHERE id IS NOT NULL AND email IS NOT NULL)"
_SCHOOLS = f"(SELECT DISTINCT CAST(id AS VARCHAR) AS id, region FROM {_l('schools')} " \
           "WHERE id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL)"
EDGES_STUDY_AT_SQL = f"""
SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(school_id AS VARCHAR) AS school_id,
       CAST(role AS VARCHAR) AS role, CAST(stage AS VARCHAR) AS stage, CAST(status AS VARCHAR) AS status
FROM {_l('school_users')}
WHERE role IS NOT NULL AND stage IS NOT NULL AND status IS NOT NULL
  AND CAST(user_id AS VARCHAR) IN (SELECT id FROM {_USERS})
  AND CAST(school_id AS VARCHAR) IN (SELECT id FROM {_SCHOOLS})
"""
EDGES_TAKES_SQL = f"""
SELECT DISTINCT CAST(id AS VARCHAR) AS id, CAST(user_id AS VARCHAR) AS user_id, CAST(paper_id AS VARCHAR) AS paper_id,
       coalesce(CAST(score AS VARCHAR), 'unknown') AS score,
       coalesce(CAST(accumulate_score AS VARCHAR), 'unknown') AS accumulate_score,
       'unknown' AS submited_at, 'unknown' AS corrected_at,
       coalesce(CAST(teacher_id AS VARCHAR), 'unknown') AS teacher_id
FROM {_l('users_papers')}
WHERE id IS NOT NULL AND CAST(user_id AS VARCHAR) IN (SELECT id FROM {_USERS})
  AND CAST(paper_id AS VARCHAR) IN (SELECT id FROM {_PAPERS})
"""
EDGES_ANSWERS_SQL = f"""
SELECT DISTINCT CAST(uq.id AS VARCHAR) AS id, CAST(uq.user_id AS VARCHAR) AS user_id,
       CAST(uq.question_id AS VARCHAR) AS question_id, coalesce(a.writing, '') AS writing,
       coalesce(CAST(uq.score AS VARCHAR), '0') AS score
FROM {_l('users_questions')} uq JOIN {_l('answers')} a ON uq.answer_id = a.id
WHERE uq.id IS NOT NULL AND CAST(uq.user_id AS VARCHAR) IN (SELECT id FROM {_USERS})
  AND CAST(uq.question_id AS VARCHAR) IN (SELECT id FROM {_QUESTIONS})
"""
EDGES_HAS_TAG_SQL = f"""
WITH nodes AS (
  SELECT 'User' AS label, id FROM {_USERS}
  UNION SELECT 'School', id FROM {_SCHOOLS}
  UNION SELECT 'Paper', id FROM {_PAPERS}
  UNION SELECT 'Question', id FROM {_QUESTIONS}
  UNION SELECT 'Tag', id FROM {_TAGS}
)
SELECT DISTINCT tg.taggable_type, CAST(tg.taggable_id AS VARCHAR) AS taggable_id, CAST(tg.tag_id AS VARCHAR) AS tag_id
FROM {_l('taggings')} tg JOIN {_l('tags')} t ON tg.tag_id = t.id
JOIN nodes n ON n.label = tg.taggable_type AND n.id = CAST(tg.taggable_id AS VARCHAR)
WHERE CAST(tg.tag_id AS VARCHAR) IN (SELECT id FROM {_TAGS})
"""
REGION_ATTEMPTS_STUDENTS_SQL = f"""
WITH su AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(school_id AS VARCHAR) AS school_id FROM {_l('school_users')}
  WHERE role IS NOT NULL AND stage IS NOT NULL AND status IS NOT NULL
), ur AS (
  SELECT DISTINCT su.user_id, s.region FROM su JOIN {_SCHOOLS} s ON s.id = su.school_id
  WHERE su.user_id IN (SELECT id FROM {_USERS})
), takes AS ({EDGES_TAKES_SQL})
SELECT ur.region, count(DISTINCT takes.id) AS attempts, count(DISTINCT takes.user_id) AS students
FROM takes JOIN ur ON ur.user_id = takes.user_id GROUP BY ur.region
"""

CONCEPT_ASSIGNMENT_SQL = f"""
WITH f AS {FILED_SQL},
concepts AS (SELECT kp AS concept, row_number() OVER (ORDER BY kp) - 1 AS num FROM (SELECT DISTINCT kp FROM f)),
n AS (SELECT count(*) AS n FROM concepts),
q AS (SELECT DISTINCT 'exam' AS question_kind, id AS question_id FROM {_QUESTIONS}
      UNION SELECT DISTINCT 'bank', id FROM f)
SELECT q.question_kind, q.question_id, c.concept
FROM q, n JOIN concepts c ON c.num = ('0x' || substr(md5('{ASSIGNMENT_SEED}:' || q.question_kind || ':' || q.question_id), 1, 15))::BIGINT % n.n
"""
