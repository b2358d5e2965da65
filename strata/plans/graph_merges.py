"""Merging into a graph built earlier: MERGE semantics on all listed properties, and bulk CREATE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import Graph, create_nodes
from strata.operators.sequence import with_sequence
from strata.operators.snapshot import latest
from strata.plans import education as edu
from strata.sources.tables import read_table

HISTORY_CUTOFF = "2022-01-01"


def sources_before(src: edu.Sources, cutoff: str, tables=("users", "papers", "users_papers")) -> edu.Sources:
    """The sources as they were before ``cutoff``: listed logs restricted to rows updated earlier (NULL excluded)."""
    day = F.lit(cutoff).cast("date")
    changed = {t: getattr(src, t).where(F.col("updated_at") < day) for t in tables}
    return edu.Sources(**{**{name: getattr(src, name) for name in edu.Sources.__dataclass_fields__}, **changed})


def merge_nodes_incremental(spark: SparkSession, root: str, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """User nodes after merging today's users into a graph built from the users known before ``cutoff``.

    A user whose name or email changed since gets a second node: MERGE matches on every property.
    """
    src = edu.Sources.read(spark, root)
    graph = edu.load_users(Graph(), sources_before(src, cutoff, ("users",)))
    graph = edu.load_users(graph, src)
    return graph.nodes["User"].select(*edu.USER_PROPS)


def bulk_create_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One new Person node per current user, without deduplication, numbered 1..n by user id (NULL last)."""
    users = latest(read_table(spark, root, "users")).select(F.col("id").alias("user_id"), "name")
    numbered = with_sequence(users, "user_id", "node_id")
    graph = create_nodes(Graph(), "Person", numbered, "node_id")
    return graph.nodes["Person"].select("node_id", "name", "user_id")


def reversed_edges(edges: DataFrame) -> DataFrame:
    """The same edges stored in the opposite direction."""
    swap = {"src": "dst", "dst": "src", "src_label": "dst_label", "dst_label": "src_label",
            "src_key": "dst_key", "dst_key": "src_key"}
    return edges.select(*[F.col(swap.get(c, c)).alias(c) for c in edges.columns])


def merge_takes_incremental(spark: SparkSession, root: str, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """takes edges after merging today's attempts into a graph built before ``cutoff``.

    The earlier edges are stored Paper -> User; a new edge is added unless one between
    the same nodes with equal properties exists in either direction.  Users or papers
    renamed since have two nodes, and a lookup by id reaches both.
    """
    src = edu.Sources.read(spark, root)
    old = sources_before(src, cutoff)
    graph = edu.load_takes(edu.load_papers(edu.load_users(Graph(), old), old), old)
    graph = graph.with_edges("takes", reversed_edges(graph.edges["takes"]))
    graph = edu.load_takes(edu.load_papers(edu.load_users(graph, src), src), src)
    return graph.edges["takes"].select(*edu.TAKES_PROPS_OUT)


# --- the same results stated in SQL (DuckDB), used by the tests --------------------------------------

MERGE_NODES_INCREMENTAL_SQL = f"""
WITH old AS (
  SELECT u.* FROM users u JOIN (SELECT id, max(sync_id) AS _s FROM users
                                WHERE updated_at < DATE '{HISTORY_CUTOFF}' GROUP BY id) l ON u.sync_id = l._s
), cur AS (
  SELECT u.* FROM users u JOIN (SELECT id, max(sync_id) AS _s FROM users GROUP BY id) l ON u.sync_id = l._s
)
SELECT CAST(id AS VARCHAR) AS id, coalesce(name, '') AS name, email FROM old WHERE id IS NOT NULL AND email IS NOT NULL
UNION
SELECT CAST(id AS VARCHAR), coalesce(name, ''), email FROM cur WHERE id IS NOT NULL AND email IS NOT NULL
"""
BULK_CREATE_NODES_SQL = """
SELECT row_number() OVER (ORDER BY u.id NULLS LAST) AS node_id, u.name, u.id AS user_id
FROM users u JOIN (SELECT id, max(sync_id) AS _s FROM users GROUP BY id) l ON u.sync_id = l._s
"""


def _as_of_sql(table: str, cutoff: str | None) -> str:
    where = f"WHERE updated_at < DATE '{cutoff}'" if cutoff else ""
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT id, max(sync_id) AS _s FROM {table} {where} GROUP BY id) l "
            f"ON t.sync_id = l._s)")


def _takes_sql(cutoff: str | None) -> str:
    return f"""(SELECT DISTINCT CAST(id AS VARCHAR) AS id, CAST(user_id AS VARCHAR) AS user_id,
       CAST(paper_id AS VARCHAR) AS paper_id, coalesce(CAST(score AS VARCHAR), 'unknown') AS score,
       coalesce(CAST(accumulate_score AS VARCHAR), 'unknown') AS accumulate_score,
       'unknown' AS submited_at, 'unknown' AS corrected_at, coalesce(CAST(teacher_id AS VARCHAR), 'unknown') AS teacher_id
     FROM {_as_of_sql('users_papers', cutoff)} WHERE id IS NOT NULL)"""


def _user_nodes_sql(cutoff: str | None) -> str:
    return (f"(SELECT DISTINCT CAST(id AS VARCHAR) AS id, coalesce(name, '') AS name, email "
            f"FROM {_as_of_sql('users', cutoff)} WHERE id IS NOT NULL AND email IS NOT NULL)")


def _paper_nodes_sql(cutoff: str | None) -> str:
    return (f"(SELECT DISTINCT CAST(id AS VARCHAR) AS id, description AS name "
            f"FROM {_as_of_sql('papers', cutoff)} WHERE id IS NOT NULL AND description IS NOT NULL)")


MERGE_TAKES_INCREMENTAL_SQL = f"""
WITH u_old AS {_user_nodes_sql(HISTORY_CUTOFF)}, p_old AS {_paper_nodes_sql(HISTORY_CUTOFF)},
u_all AS (SELECT * FROM u_old UNION SELECT * FROM {_user_nodes_sql(None)}),
p_all AS (SELECT * FROM p_old UNION SELECT * FROM {_paper_nodes_sql(None)}),
e_old AS (SELECT u.name AS un, u.email AS ue, p.name AS pn, t.* FROM {_takes_sql(HISTORY_CUTOFF)} t
          JOIN u_old u ON u.id = t.user_id JOIN p_old p ON p.id = t.paper_id),
e_new AS (SELECT u.name AS un, u.email AS ue, p.name AS pn, t.* FROM {_takes_sql(None)} t
          JOIN u_all u ON u.id = t.user_id JOIN p_all p ON p.id = t.paper_id),
e AS (SELECT * FROM e_old UNION SELECT * FROM e_new)
SELECT id, user_id, paper_id, score, accumulate_score, submited_at, corrected_at, teacher_id FROM e
"""
