"""Graph reads: neighbours, k-hop reach, connected components, tag profiles and co-attempts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.graph import Graph, merge_nodes, one_hop
from strata.operators.pairs import shared_item_pairs
from strata.operators.snapshot import latest
from strata.plans import education as edu
from strata.plans.graph_jobs import (EDGES_ANSWERS_SQL, EDGES_HAS_TAG_SQL, EDGES_STUDY_AT_SQL, EDGES_TAKES_SQL,
                                    NODES_PAPER_SQL, NODES_TAG_SQL, NODES_USER_SQL)
from strata.plans.graph_refresh import LINKS, flagged, rows_of_ids
from strata.session import shared_root
from strata.sources.tables import read_table


def _graph(spark: SparkSession, root: str, *loads) -> Graph:
    src = edu.Sources.read(spark, root)
    graph = Graph()
    for load in loads:
        graph = load(graph, src)
    return graph


ONE_HOP_START_ID = "1"


def one_hop_neighbors(spark: SparkSession, root: str, start_id: str = ONE_HOP_START_ID) -> DataFrame:
    """Names of the papers reached by every takes edge leaving the User nodes with the given id.

    Only the start user's nodes and attempts are merged, so no other edge is built.
    """
    src = edu.Sources.read(spark, root, ("users", "papers", "users_papers"))
    start = edu.user_rows(src.snapshot("users")).where(F.col("id") == start_id)
    graph = edu.load_papers(merge_nodes(Graph(), "User", start, edu.USER_PROPS), src)
    graph = edu.merge_takes(graph, edu.takes_rows(src.attempts()).where(F.col("user_id") == start_id))
    return one_hop(graph, "User", "id", start_id, "takes", "name", alias="paper_name")


K_HOP_START_ID = "2"


def links_at(src: edu.Sources, kind: str, places: DataFrame) -> DataFrame:
    """``(label, key, other_label, other_key)`` of the edges of one type at some places, seen from there.

    ``places(label, key)`` are distinct nodes.  Only rows that name one of them, and the nodes that these rows name, are merged.
    """
    link = LINKS[kind]
    log = getattr(src, link.log)
    ends = link.ends(log)
    for side in ("src", "dst"):
        ends = flagged(ends, places, [f"{side}_label", f"{side}_key"], f"_{side}")
    near = ends.where("_src or _dst").select("id").distinct()
    rows = rows_of_ids(log, near)

    def named(table: str, *columns: str) -> DataFrame:
        keys = rows.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("id")).distinct()
        return rows_of_ids(getattr(src, table), keys)

    part = replace(src, **{link.log: rows})
    if "user_id" in log.columns:
        part = replace(part, users=named("users", "user_id"))
    if "school_id" in log.columns:
        part = replace(part, schools=named("schools", "school_id"))
    if "paper_id" in log.columns:
        part = replace(part, papers=named("papers", "paper_id"))
    if kind == "answers":
        questions = named("questions", "question_id")
        part = replace(part, answers=named("answers", "answer_id"), questions=questions,
                       papers=rows_of_ids(src.papers, questions.select(F.col("paper_id").alias("id")).distinct()))
    graph = Graph()
    for load in edu.NODE_LOADS:
        graph = load(graph, part)
    edges = link.load(graph, part).edges[kind].select("src_label", "src_key", "dst_label", "dst_key")
    both = edges.unionByName(edges.toDF("dst_label", "dst_key", "src_label", "src_key"))
    return both.toDF("label", "key", "other_label", "other_key").join(places, ["label", "key"], "left_semi")


def k_hop(src: edu.Sources, start_id: str, k: int, edge_types: Sequence[str]) -> DataFrame:
    """``(label, node_id, hops)`` of every node within ``k`` undirected hops of a user.

    Breadth-first: each hop merges the edges at the nodes reached last, so the rest of the graph is never built.
    """
    shared_root(src.users.sparkSession)  # checkpoints need a folder
    user = rows_of_ids(src.users, src.users.select("id").where(F.col("id").cast("string") == start_id).distinct())
    start = merge_nodes(Graph(), "User", edu.user_rows(latest(user)), edu.USER_PROPS).nodes["User"]
    frontier = start.select(F.lit("User").alias("label"), F.col("id").alias("key")).checkpoint()
    visited = frontier.withColumn("hops", F.lit(0))
    for hop in range(1, k + 1):
        found = reduce(DataFrame.unionByName, [links_at(src, kind, frontier) for kind in edge_types])
        reached = found.select(F.col("other_label").alias("label"), F.col("other_key").alias("key")).distinct()
        frontier = reached.join(visited, ["label", "key"], "left_anti").checkpoint()
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hop)))
    return visited.select("label", F.col("key").alias("node_id"), "hops")


def k_hop_neighbors(spark: SparkSession, root: str, start_id: str = K_HOP_START_ID, k: int = 2) -> DataFrame:
    """Every node within two hops of a start user over study_at, takes and answers edges, either direction."""
    return k_hop(edu.Sources.read(spark, root), start_id, k, ("study_at", "takes", "answers"))


def user_paper_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the user-paper attempt graph, labelled by their smallest user id.

    Users and papers are encoded as even and odd vertex numbers (ids below 2^62).
    """
    shared_root(spark)  # components checkpoint each round into the shared folder
    up = latest(read_table(spark, root, "users_papers")).where(
        F.col("user_id").isNotNull() & F.col("paper_id").isNotNull())
    edges = up.select((F.col("user_id") * 2).alias("u"), (F.col("paper_id") * 2 + 1).alias("v"))
    comps = connected_components(edges)
    users = comps.where(F.pmod("vertex", F.lit(2)) == 0).select(
        (F.col("vertex") / 2).cast("bigint").alias("user_id"), "component")
    label = users.groupBy("component").agg(F.min("user_id").alias("smallest"))
    return users.join(label, "component").select("user_id", F.col("smallest").alias("component"))


def student_tag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user and tag: answers edges from the user to questions carrying that tag."""
    graph = _graph(spark, root, edu.load_users, edu.load_schools, edu.load_papers, edu.load_questions,
                   edu.load_tags, edu.load_answers, edu.load_has_tag)
    answers = graph.edges["answers"].select(F.col("src").alias("user"), F.col("dst").alias("question"))
    tagged = graph.edges["has_tag"].where(F.col("src_label") == "Question").select(
        F.col("src").alias("question"), F.col("dst").alias("tag"))
    counts = answers.join(tagged, "question").groupBy("user", "tag").agg(F.count(F.lit(1)).alias("answers"))
    users = graph.nodes["User"].select(F.col("vid").alias("user"), F.col("id").alias("user_id"))
    tags = graph.nodes["Tag"].select(F.col("vid").alias("tag"), F.col("id").alias("tag_id"),
                                     F.col("name").alias("tag_name"))
    return counts.join(users, "user").join(tags, "tag").select("user_id", "tag_id", "tag_name", "answers")


CO_ATTEMPT_MIN_SHARED = 3


def co_attempt_pairs(spark: SparkSession, root: str, min_shared: int = CO_ATTEMPT_MIN_SHARED) -> DataFrame:
    """Pairs of students who attempted at least ``min_shared`` of the same papers (current attempts)."""
    up = latest(read_table(spark, root, "users_papers"))
    pairs = shared_item_pairs(up, "user_id", "paper_id", min_shared)
    return pairs.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("shared").alias("shared_papers"))


# --- the same results stated in SQL (DuckDB), used by the tests --------------------------------------


ONE_HOP_NEIGHBORS_SQL = f"""
SELECT p.name AS paper_name FROM ({EDGES_TAKES_SQL}) t JOIN ({NODES_PAPER_SQL}) p ON p.id = t.paper_id
WHERE t.user_id = '{ONE_HOP_START_ID}'
"""
CO_ATTEMPT_PAIRS_SQL = f"""
WITH up AS (SELECT DISTINCT user_id, paper_id FROM (SELECT u.* FROM users_papers u JOIN (
  SELECT id, max(sync_id) AS _s FROM users_papers GROUP BY id) l ON u.sync_id = l._s)
  WHERE user_id IS NOT NULL AND paper_id IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_papers
FROM up a JOIN up b ON a.paper_id = b.paper_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) >= {CO_ATTEMPT_MIN_SHARED}
"""

STUDENT_TAG_PROFILE_SQL = f"""
WITH a AS ({EDGES_ANSWERS_SQL}), h AS ({EDGES_HAS_TAG_SQL}), t AS ({NODES_TAG_SQL})
SELECT a.user_id, h.tag_id, t.name AS tag_name, count(*) AS answers
FROM a JOIN h ON h.taggable_type = 'Question' AND h.taggable_id = a.question_id JOIN t ON t.id = h.tag_id
GROUP BY a.user_id, h.tag_id, t.name
"""

K_HOP_NEIGHBORS_SQL = f"""
WITH adj AS (
  SELECT 'User' AS la, user_id AS a, 'School' AS lb, school_id AS b FROM ({EDGES_STUDY_AT_SQL})
  UNION SELECT 'User', user_id, 'Paper', paper_id FROM ({EDGES_TAKES_SQL})
  UNION SELECT 'User', user_id, 'Question', question_id FROM ({EDGES_ANSWERS_SQL})
), und AS (SELECT la, a, lb, b FROM adj UNION SELECT lb, b, la, a FROM adj),
start AS (SELECT 'User' AS label, id AS node_id FROM ({NODES_USER_SQL}) WHERE id = '{K_HOP_START_ID}'),
h1 AS (SELECT DISTINCT und.lb AS label, und.b AS node_id FROM und JOIN start s ON und.la = s.label AND und.a = s.node_id),
h2 AS (SELECT DISTINCT und.lb AS label, und.b AS node_id FROM und JOIN h1 ON und.la = h1.label AND und.a = h1.node_id)
SELECT label, node_id, CAST(min(h) AS INT) AS hops FROM (
  SELECT label, node_id, 0 AS h FROM start UNION ALL SELECT label, node_id, 1 FROM h1
  UNION ALL SELECT label, node_id, 2 FROM h2
) GROUP BY label, node_id
"""

USER_PAPER_COMPONENTS_SQL = """
WITH RECURSIVE up AS (
  SELECT DISTINCT u.user_id, u.paper_id FROM users_papers u
  JOIN (SELECT id, max(sync_id) AS _s FROM users_papers GROUP BY id) l ON u.sync_id = l._s
  WHERE u.user_id IS NOT NULL AND u.paper_id IS NOT NULL
), e AS (
  SELECT 'u' || user_id AS a, 'p' || paper_id AS b FROM up UNION SELECT 'p' || paper_id, 'u' || user_id FROM up
), reach(v, uid) AS (
  SELECT DISTINCT 'u' || user_id, user_id FROM up
  UNION SELECT e.b, reach.uid FROM reach JOIN e ON e.a = reach.v
)
SELECT CAST(substr(v, 2) AS BIGINT) AS user_id, min(uid) AS component FROM reach WHERE v LIKE 'u%' GROUP BY v
"""
