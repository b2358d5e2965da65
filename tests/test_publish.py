"""Exports and graph builds: read-back equality, idempotent merges and rebuilds."""

from __future__ import annotations

import oracle
from strata.plans import graph_jobs, publish
from strata.plans.publish import graph_dangling_edges as dangling_job
from strata.plans.hierarchy import load_bank
from strata.operators.graph import Graph, element_counts
from strata.sources.csv import read_csv, write_csv


def _counts(df):
    return {r["element"]: r["count"] for r in df.collect()}


def test_exports_read_back_equal_to_the_snapshots(spark, odd, tmp_path):
    dest = str(tmp_path / "export")
    written = {r["export"]: r["rows"] for r in publish.snapshot_export_all(spark, odd, dest).collect()}
    snaps = publish.snapshot_exports(spark, odd)
    assert set(written) == set(snaps)
    for name, df in snaps.items():
        back = read_csv(spark, f"{dest}/{name}")
        text = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
        assert back.columns == df.columns
        assert oracle.spark_rows(back) == oracle.spark_rows(text)
        assert written[name] == df.count()


def test_second_merge_adds_nothing_and_rebuild_matches_first_build(spark, sf001, tmp_path):
    store = publish.GraphStore(spark, str(tmp_path / "graph"))
    first = _counts(publish.load_merge(spark, sf001, store))
    second = _counts(publish.load_merge(spark, sf001, store))
    rebuilt = _counts(publish.rebuild(spark, sf001, store))
    assert first == second == rebuilt
    assert store.current() == 3 and store.versions() == [1, 2, 3]


def test_a_graph_from_files_equals_one_from_tables(spark, odd, tmp_path):
    files, store = str(tmp_path / "files"), publish.GraphStore(spark, str(tmp_path / "from-files"))
    publish.export_all(spark, odd, files)
    write_csv(spark.read.parquet(f"{odd}/question_bank.parquet"), f"{files}/question_bank")
    edges = publish.load_files(spark, files, store)

    tables = publish.GraphStore(spark, str(tmp_path / "from-tables"))
    publish.load_merge(spark, odd, tables)
    want = tables.read()
    assigned = graph_jobs.concept_assignment(spark, odd).selectExpr("question_id as src", "concept as dst")
    loaded = store.read()
    for label, nodes in want.nodes.items():
        assert oracle.spark_rows(loaded.nodes[label]) == oracle.spark_rows(nodes)
    for kind, table in want.edges.items():
        assert oracle.spark_rows(loaded.edges[kind]) == oracle.spark_rows(table)
    concepts = edges.where("edge_type = 'has_concept'").select("src", "dst")
    assert {tuple(r) for r in concepts.collect()} == {tuple(r) for r in assigned.collect()}
    assert set(edges.select("edge_type").distinct().toPandas()["edge_type"]) == {*want.edges, "has_concept"}

    before = _counts(element_counts(loaded))
    publish.load_files(spark, files, store)
    assert _counts(element_counts(store.read())) == before


def test_a_stopped_build_leaves_the_version_before_it(spark, tmp_path):
    store = publish.GraphStore(spark, str(tmp_path / "graph"))
    users = Graph({"User": spark.createDataFrame([("v", "1")], "vid string, id string")})
    assert store.current() is None and store.write(users) == 1
    store.write_tables(2, Graph({"User": users.nodes["User"].limit(0)}))  # stops before it is marked complete
    assert store.current() == 1 and store.read().nodes["User"].count() == 1
    assert store.write(users) == 3 and store.current() == 3


def test_repeated_bank_rows_change_no_count(spark, sf001):
    bank = spark.read.parquet(f"{sf001}/question_bank.parquet")
    once = _counts(element_counts(load_bank(Graph(), bank)))
    twice = _counts(element_counts(load_bank(load_bank(Graph(), bank), bank.unionAll(bank))))
    assert once == twice


def test_counts_on_an_empty_graph_equal_the_element_jobs(spark, sf001, tmp_path):
    from strata.plans import graph_jobs, hierarchy

    counts = _counts(publish.graph_load_merge(spark, sf001, str(tmp_path / "g")))
    bank = hierarchy.hierarchy_nodes(spark, sf001).groupBy("label").count().collect()
    expected = {r["label"]: r["count"] for r in bank}
    expected.update({
        "User": graph_jobs.nodes_user(spark, sf001).count(),
        "School": graph_jobs.nodes_school(spark, sf001).count(),
        "Paper": graph_jobs.nodes_paper(spark, sf001).count(),
        "Tag": graph_jobs.nodes_tag(spark, sf001).count(),
        "Question": graph_jobs.nodes_question(spark, sf001).count() + hierarchy.bank_question_nodes(spark, sf001).count(),
        "study_at": graph_jobs.edges_study_at(spark, sf001).count(),
        "compose": graph_jobs.edges_compose(spark, sf001).count(),
        "takes": graph_jobs.edges_takes(spark, sf001).count(),
        "answers": graph_jobs.edges_answers(spark, sf001).count(),
        "has_tag": graph_jobs.edges_has_tag(spark, sf001).count(),
    })
    edges = hierarchy.hierarchy_edges(spark, sf001).groupBy("edge_type").count().collect()
    expected.update({r["edge_type"]: r["count"] for r in edges})
    assert counts == expected


def test_a_built_graph_has_no_dangling_edges(spark, sf001, tmp_path):
    assert dangling_job(spark, sf001, str(tmp_path / "g")).count() == 0


def test_a_removed_node_table_shows_up_as_dangling(spark):
    from strata.operators.graph import Lookup, dangling_edges, merge_edges, merge_nodes

    users = spark.createDataFrame([("1",)], "id string")
    schools = spark.createDataFrame([("9",)], "id string")
    graph = merge_nodes(merge_nodes(Graph(), "User", users, ("id",)), "School", schools, ("id",))
    rows = spark.createDataFrame([("1", "9")], "user_id string, school_id string")
    graph = merge_edges(graph, "study_at", rows, Lookup("user_id", "User"), Lookup("school_id", "School"))
    broken = Graph({"User": graph.nodes["User"]}, graph.edges)
    assert [tuple(r) for r in dangling_edges(broken).collect()] == [("study_at", "dst", "School", "9")]


def test_bulk_export_links_nodes_by_key(spark, odd, tmp_path):
    dest = str(tmp_path / "bulk")
    manifest = publish.graph_bulk_export(spark, odd, dest).collect()
    folder = publish.latest_bulk_export(spark, dest)
    keys: dict[str, list] = {}
    sizes: dict[tuple, int] = {}
    for r in sorted(manifest, key=lambda r: r["kind"], reverse=True):  # nodes first
        sizes[r["element"], r["kind"]] = sizes.get((r["element"], r["kind"]), 0) + r["row_count"]
        if r["kind"] == "node":
            keys[r["element"]] = [n["key"] for n in read_csv(spark, f"{folder}/nodes/{r['element']}").collect()]
            assert len(keys[r["element"]]) == r["row_count"] and r["sources"] is None
            continue
        edges = read_csv(spark, f"{folder}/edges/{r['src_label']}-{r['element']}-{r['dst_label']}").collect()
        starts, ends = {e["start_key"] for e in edges}, {e["end_key"] for e in edges}
        assert (len(edges), len(starts), len(ends)) == (r["row_count"], r["sources"], r["targets"])
        assert starts <= set(keys[r["src_label"]]) and ends <= set(keys[r["dst_label"]])
    every = [key for label in keys.values() for key in label]
    assert len(set(every)) == len(every)
    assert sizes == {(r["element"], r["kind"]): r["count"] for r in publish.graph_load_merge(spark, odd).collect() if r["count"]}
    assert {(r["src_label"], r["dst_label"]) for r in manifest if r["element"] == "takes"} == {("User", "Paper")}

    one = Graph({"Tag": spark.createDataFrame([("k", "", None)], "vid string, name string, note string")})
    publish.bulk_export(one, dest)
    newer = publish.latest_bulk_export(spark, dest)
    assert newer != folder and [tuple(r) for r in read_csv(spark, f"{newer}/nodes/Tag").collect()] == [("k", "", None)]
