"""End-to-end jobs: CSV snapshot exports and the graph build, merge and rebuild.

A graph is stored as one Parquet table per node label and per edge type under a
version folder; a build reads the current version and writes the next one, never
over the folder it reads, and marks it complete at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import EDGE_COLUMNS, Graph, dangling_edges, element_counts
from strata.plans import education as edu
from strata.plans.graph_jobs import merge_concepts
from strata.plans.hierarchy import ASSIGNMENT_SEED, load_bank_edges, load_bank_nodes
from strata.plans.snapshots import USERS_QUESTIONS_EXPORT_SQL as _UQ
from strata.plans.snapshots import latest_table, taggings_export, users_papers_export, users_questions_export
from strata.schemas import QUESTION_BANK_SCHEMA
from strata.session import fresh_dir, list_dir, path_exists
from strata.sources.csv import read_csv, write_csv
from strata.sources.graph_store import GraphStore
from strata.sources.tables import read_table

# --- CSV exports ---------------------------------------------------------------------------------

PLAIN_EXPORTS = ("users", "schools", "school_users", "papers", "questions", "tags")


def snapshot_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine snapshot exports feeding the graph, by table name."""
    exports = {t: latest_table(spark, root, t) for t in PLAIN_EXPORTS}
    exports["users_papers"] = users_papers_export(read_table(spark, root, "users_papers"))
    exports["users_questions"] = users_questions_export(read_table(spark, root, "users_questions"),
                                                        read_table(spark, root, "answers"))
    exports["taggings"] = taggings_export(read_table(spark, root, "taggings"), read_table(spark, root, "tags"))
    return exports


def export_all(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Write every snapshot export as a headed CSV folder ``dest/<table>``; one row per export with its size."""
    counts = [(name, write_csv(df, f"{dest}/{name}")) for name, df in snapshot_exports(spark, root).items()]
    return spark.createDataFrame(counts, "export string, rows bigint")


def snapshot_export_all(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return export_all(spark, root, dest or fresh_dir(spark, "export"))


def csv_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Export the latest responses with their written answers as CSV and read them back as text."""
    path = dest or f"{fresh_dir(spark, 'csv')}/users_questions"
    write_csv(snapshot_exports(spark, root)["users_questions"], path)
    return read_csv(spark, path)


# --- the graph build ------------------------------------------------------------------------------


def build_into(src: edu.Sources | edu.ExportedFiles, bank: DataFrame, base: Graph, store: GraphStore) -> int:
    """Merge everything into ``base`` and store the result as a new version, nodes first.

    The merged node tables are written and read back before any edge is loaded, so the
    edge loads look endpoints up in stored tables instead of recomputing every node
    merge; this keeps plans short as the graph grows.
    """
    graph = base
    for load in edu.NODE_LOADS:
        graph = load(graph, src)
    graph = load_bank_nodes(graph, bank)
    version = store.next_version()
    store.write_tables(version, Graph(graph.nodes, {}), edges=False)
    graph = Graph(store.read(version).nodes, dict(base.edges))
    for load in edu.EDGE_LOADS:
        graph = load(graph, src)
    graph = load_bank_edges(graph, bank)
    store.write_tables(version, Graph({}, graph.edges), nodes=False)
    store.publish(version)
    return version


def _tables(spark: SparkSession, root: str) -> tuple[edu.Sources, DataFrame]:
    return edu.Sources.read(spark, root), read_table(spark, root, "question_bank")


def load_merge(spark: SparkSession, root: str, store: GraphStore) -> DataFrame:
    """Merge into the store's current graph, write the result as a new version and count its elements."""
    version = build_into(*_tables(spark, root), store.read(), store)
    return element_counts(store.read(version))


def rebuild(spark: SparkSession, root: str, store: GraphStore) -> DataFrame:
    """Discard the current graph and build from an empty one, replacing it as the current version."""
    version = build_into(*_tables(spark, root), Graph(), store)
    return element_counts(store.read(version))


def graph_load_merge(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Element counts per node label and edge type after merging everything into the stored graph."""
    return load_merge(spark, root, GraphStore(spark, store_root or fresh_dir(spark, "graph")))


def graph_rebuild(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Element counts of a graph rebuilt from the current snapshots, whatever was stored before."""
    return rebuild(spark, root, GraphStore(spark, store_root or fresh_dir(spark, "graph")))


def load_files(spark: SparkSession, folder: str, store: GraphStore, seed: str = ASSIGNMENT_SEED) -> DataFrame:
    """Merge a graph from CSV files alone into the store's current one, then give every question a concept.

    ``folder`` holds the exports that ``export_all`` writes and the question bank, ``question_bank``, as a tenth.  Returns
    the stored edges by the ids of their ends, or by the names of catalogue nodes.
    """
    bank = read_csv(spark, f"{folder}/question_bank", QUESTION_BANK_SCHEMA)
    build_into(edu.ExportedFiles(spark, folder), bank, store.read(), store)
    store.write(merge_concepts(store.read(), seed))
    return edge_list(store.read())


def edge_list(graph: Graph) -> DataFrame:
    """Every edge: ``edge_type``, ``src_label``, ``src``, ``dst_label``, ``dst``, the ends given by the key they are found by."""
    return reduce(DataFrame.unionByName, [
        edges.select(F.lit(kind).alias("edge_type"), "src_label", F.col("src_key").alias("src"), "dst_label",
                     F.col("dst_key").alias("dst")) for kind, edges in graph.edges.items()])


def latest_bulk_export(spark: SparkSession, dest: str) -> str | None:
    """The folder of the newest finished export under ``dest``."""
    done = [v for v in _bulk_exports(spark, dest) if path_exists(spark, f"{dest}/{v}/manifest/_SUCCESS")]
    return f"{dest}/{done[-1]}" if done else None


def _bulk_exports(spark: SparkSession, dest: str) -> list[str]:
    return sorted(name for name in list_dir(spark, dest) if name.startswith("export-"))


def bulk_export(graph: Graph, dest: str) -> DataFrame:
    """Write ``graph`` as CSV files that a graph database can bulk-load; returns the manifest, one row per folder.

    ``nodes/<label>`` holds each node's ``key`` and properties, ``edges/<source label>-<type>-<target label>`` the ``start_key``,
    ``end_key`` and properties of edges.  Every export gets a new folder under ``dest``, and its manifest is written last, so
    ``latest_bulk_export`` finds the earlier one until the new one is whole.
    """
    spark = next(iter(graph.nodes.values())).sparkSession
    earlier = _bulk_exports(spark, dest)
    folder = f"{dest}/export-{int(earlier[-1].split('-')[1]) + 1 if earlier else 1:06d}"
    nodes = [df.agg(F.count("*").alias("row_count")).select(
        F.lit("node").alias("kind"), F.lit(label).alias("element"), F.lit(None).cast("string").alias("src_label"),
        F.lit(None).cast("string").alias("dst_label"), "row_count", F.lit(None).cast("bigint").alias("sources"),
        F.lit(None).cast("bigint").alias("targets")) for label, df in graph.nodes.items()]
    edges = [df.groupBy("src_label", "dst_label").agg(
        F.count("*").alias("row_count"), F.countDistinct("src").alias("sources"), F.countDistinct("dst").alias("targets")).select(
        F.lit("edge").alias("kind"), F.lit(kind).alias("element"), "src_label", "dst_label", "row_count", "sources", "targets")
        for kind, df in graph.edges.items()]
    manifest = reduce(DataFrame.unionByName, nodes + edges).where("row_count > 0")
    schema, found = manifest.schema, manifest.collect()  # a row for each pair of labels that an edge type connects
    for row in found:
        if row["kind"] == "node":
            write_csv(graph.nodes[row["element"]].withColumnRenamed("vid", "key"), f"{folder}/nodes/{row['element']}")
        else:
            between = graph.edges[row["element"]].where((F.col("src_label") == row["src_label"]) & (F.col("dst_label") == row["dst_label"]))
            write_csv(between.select(F.col("src").alias("start_key"), F.col("dst").alias("end_key"),
                                     *[c for c in between.columns if c not in EDGE_COLUMNS]),
                      f"{folder}/edges/{row['src_label']}-{row['element']}-{row['dst_label']}")
    spark.createDataFrame(found, schema).coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def graph_bulk_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Build the graph from the tables and write it as files for bulk loading; which labels each edge type connects."""
    store = GraphStore(spark, fresh_dir(spark, "graph"))
    version = build_into(*_tables(spark, root), Graph(), store)
    return bulk_export(store.read(version), dest or fresh_dir(spark, "bulk"))


# --- the same results stated in SQL (DuckDB), used by the tests --------------------------------------


CSV_EXPORT_SQL = f"""
SELECT CAST(sync_id AS VARCHAR) AS sync_id, CAST(id AS VARCHAR) AS id, CAST(score AS VARCHAR) AS score,
       CAST(kind AS VARCHAR) AS kind, CAST(paper_pageable_type AS VARCHAR) AS paper_pageable_type,
       CAST(user_id AS VARCHAR) AS user_id, CAST(question_id AS VARCHAR) AS question_id,
       CAST(users_paper_id AS VARCHAR) AS users_paper_id, CAST(answer_id AS VARCHAR) AS answer_id,
       CAST(correction_id AS VARCHAR) AS correction_id, CAST(created_at AS VARCHAR) AS created_at,
       CAST(updated_at AS VARCHAR) AS updated_at, CAST(deleted_at AS VARCHAR) AS deleted_at, writing
FROM ({_UQ})
"""


def graph_dangling_edges(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the graph into a store, then report edges of the stored version whose endpoint node is missing."""
    store = GraphStore(spark, store_root or fresh_dir(spark, "graph-check"))
    version = build_into(*_tables(spark, root), Graph(), store)
    return dangling_edges(store.read(version))
