"""Hand-worked edge cases for the operators and loads."""

from __future__ import annotations

import datetime as dt


from helpers import day, log, sources
from strata.functions import json_member, json_member_kind
from strata.operators.graph import Graph, Lookup, merge_edges, merge_nodes
from strata.operators.incremental import conform, extract_changed, upsert
from strata.operators.quality import row_differences
from strata.operators.sequence import with_sequence
from strata.operators.snapshot import latest
from strata.plans import education as edu
from strata.plans.graph_jobs import assign_concepts
from strata.plans.hierarchy import load_bank
from strata.plans.reports import email_key
from strata.plans.snapshots import users_papers_export
from strata.schemas import QUESTION_BANK_SCHEMA, source_schema
from strata.sources.csv import read_csv, write_csv


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_extract_is_strict_and_null_fails_only_its_own_test(spark):
    rows = spark.createDataFrame(
        [(1, day("2024-01-11")), (2, day("2024-01-10")), (3, None), (0, None)], "id long, updated_at date")
    assert ids(extract_changed(rows, 2, dt.datetime(2024, 1, 10))) == [1, 3]


def test_extract_falls_back_to_id_without_updated_at(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,), (0,)], "id long")
    assert ids(extract_changed(rows, 2, dt.datetime(2024, 1, 10))) == [3]


def test_null_cursor_parts_are_open_bounds(spark):
    rows = spark.createDataFrame([(1, None), (None, day("2020-01-01"))], "id long, updated_at date")
    assert extract_changed(rows, None, None).count() == 2


def test_conform_drops_unknown_fills_missing_and_coerces(spark):
    batch = spark.createDataFrame([(1, "a", "x", dt.datetime(2024, 1, 2, 3, 0))],
                                  "id long, name string, extra string, created_at timestamp_ntz")
    out = conform(batch, source_schema("users")).collect()[0]
    assert "extra" not in out.asDict()
    assert out["email"] is None and out["name"] == "a" and out["created_at"] == day("2024-01-02")


def test_conform_casts_text_to_numbers(spark):
    batch = spark.createDataFrame([("7", "12.5")], "id string, score string")
    out = conform(batch, source_schema("users_papers")).collect()[0]
    assert out["id"] == 7 and str(out["score"]) == "12.50"


def test_sequence_continues_after_the_greatest_sync_id(spark):
    batch = spark.createDataFrame([(7,), (3,)], "id long")
    got = {r["id"]: r["sync_id"] for r in with_sequence(batch, "id", "sync_id", start=10).collect()}
    assert got == {3: 11, 7: 12}


def test_sequence_puts_null_ids_last_and_is_dense(spark):
    batch = spark.createDataFrame([(None,), (5,), (5,), (1,)], "id long")
    got = sorted((r["sync_id"], r["id"]) for r in with_sequence(batch, "id", "sync_id", num_partitions=3).collect())
    assert [s for s, _ in got] == [1, 2, 3, 4]
    assert [i for _, i in got] == [1, 5, 5, None]


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string")
    assert sorted(upsert(target, batch).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_keeps_null_ids_from_both_sides(spark):
    target = spark.createDataFrame([(None, "t")], "id long, v string")
    batch = spark.createDataFrame([(None, "b")], "id long, v string")
    assert sorted(r["v"] for r in upsert(target, batch).collect()) == ["b", "t"]


def test_csv_round_trip_keeps_null_empty_and_special_text(spark, tmp_path):
    # Made-up values chosen to break naive CSV handling.
    values = [None, "", " a ", 'x"y,z', "line1\nline2", "cr\r\nlf", "trail\\", "中文", "\r", '"']
    df = spark.createDataFrame(list(enumerate(values)), "k int, t string")
    path = str(tmp_path / "out")
    assert write_csv(df.repartition(3), path) == len(values)
    back = {int(r["k"]): r["t"] for r in read_csv(spark, path).collect()}
    assert back == dict(enumerate(values))


def test_csv_read_fills_absent_columns(spark, tmp_path):
    path = str(tmp_path / "bank")
    write_csv(spark.createDataFrame([("b1", "")], "id string, problem string"), path)
    row = read_csv(spark, path, QUESTION_BANK_SCHEMA).collect()[0]
    assert row["id"] == "b1" and row["problem"] == "" and row["difficulty"] is None


def test_latest_keeps_deleted_rows(spark):
    df = log(spark, "papers", [{"id": 1}, {"id": 2}, {"id": 1, "deleted_at": day("2024-01-01")}])
    assert sorted(r["sync_id"] for r in latest(df).collect()) == [2, 3]


def test_latest_groups_null_ids(spark):
    df = log(spark, "papers", [{"id": None}, {"id": None}])
    assert [r["sync_id"] for r in latest(df).collect()] == [2]


def test_responses_join_the_newest_answer_version(spark):
    from strata.plans.snapshots import users_questions_export

    uq = log(spark, "users_questions", [{"id": 1, "answer_id": None}, {"id": 2, "answer_id": 99},
                                        {"id": 3, "answer_id": 5}])
    answers = log(spark, "answers", [{"id": 5, "writing": "old"}, {"id": 5, "writing": "new"}])
    out = users_questions_export(uq, answers).collect()
    assert [(r["id"], r["writing"]) for r in out] == [(3, "new")]


def test_json_member_keeps_json_text(spark):
    df = spark.createDataFrame([('{"progress":"half"}',), ('{"progress":null}',), ("{}",)], "m string")
    got = [r[0] for r in df.select(json_member("m", "progress")).collect()]
    assert got == ['"half"', "null", None]


def test_json_member_kind(spark):
    df = spark.createDataFrame([("{bad",), ("[1]",), ('{"progress": 2}',), ('{"progress": [1]}',)], "m string")
    got = [r[0] for r in df.select(json_member_kind("m", "progress")).collect()]
    assert got == ["invalid", "invalid", "number", "array"]


def test_the_last_of_repeated_members_counts(spark):
    attempts = log(spark, "users_papers", [{"id": 1, "paper_id": 1, "meta": '{"progress": 1, "a": 2, "progress": {"b": 2}}'}])
    assert users_papers_export(attempts).first()["progress"] == '{"b":2}'
    assert attempts.select(json_member_kind("meta", "progress")).first()[0] == "object"


def test_emails_match_whatever_blanks_surround_them(spark):
    emails = ["A@x.org", "\u00a0a@x.org\u3000", "\ta@X.org \u2003", "a @x.org"]
    found = spark.createDataFrame([(e,) for e in emails], "email string").select(email_key()).collect()
    assert [r[0] for r in found] == ["a@x.org"] * 3 + ["a @x.org"]


def _users(graph):
    return sorted(tuple(r) for r in graph.nodes["User"].select("id", "name", "email").collect())


def test_merge_nodes_matches_every_property(spark):
    rows = spark.createDataFrame([("1", "A", "e"), ("1", "A", "e")], "id string, name string, email string")
    graph = merge_nodes(Graph(), "User", rows, ("id", "name", "email"))
    changed = spark.createDataFrame([("1", "B", "e")], "id string, name string, email string")
    graph = merge_nodes(graph, "User", changed, ("id", "name", "email"))
    assert _users(graph) == [("1", "A", "e"), ("1", "B", "e")]
    again = merge_nodes(graph, "User", changed, ("id", "name", "email"))
    assert _users(again) == _users(graph)


def test_user_defaults_and_null_properties(spark):
    src = sources(spark, users=[{"id": 1, "name": None, "email": "e"}, {"id": 2, "name": "n", "email": None}])
    assert _users(edu.load_users(Graph(), src)) == [("1", "", "e")]


def test_edge_lookup_fans_out_and_drops_misses(spark):
    users = spark.createDataFrame([("1", "A"), ("1", "B")], "id string, name string")
    schools = spark.createDataFrame([("9",)], "id string")
    graph = merge_nodes(merge_nodes(Graph(), "User", users, ("id", "name")), "School", schools, ("id",))
    rows = spark.createDataFrame([("1", "9"), ("2", "9")], "user_id string, school_id string")
    graph = merge_edges(graph, "study_at", rows, Lookup("user_id", "User"), Lookup("school_id", "School"))
    assert graph.edges["study_at"].count() == 2


def test_undirected_merge_matches_reverse_edge(spark):
    a = spark.createDataFrame([("a",)], "id string")
    b = spark.createDataFrame([("b",)], "id string")
    graph = merge_nodes(merge_nodes(Graph(), "A", a, ("id",)), "B", b, ("id",))
    back = spark.createDataFrame([("b", "a", "p")], "src_id string, dst_id string, w string")
    graph = merge_edges(graph, "t", back, Lookup("src_id", "B"), Lookup("dst_id", "A"), ("w",))
    forth = spark.createDataFrame([("a", "b", "p")], "src_id string, dst_id string, w string")
    merged = merge_edges(graph, "t", forth, Lookup("src_id", "A"), Lookup("dst_id", "B"), ("w",), undirected=True)
    assert merged.edges["t"].count() == 1


def test_papers_without_description_load_nothing(spark):
    src = sources(spark, papers=[{"id": 1, "description": None}, {"id": 2, "description": ""}],
                  questions=[{"id": 10, "paper_id": 1, "score": 5}, {"id": 11, "paper_id": 2, "score": 5}])
    graph = edu.load_questions(edu.load_papers(Graph(), src), src)
    assert [tuple(r) for r in graph.nodes["Paper"].select("id", "name").collect()] == [("2", "")]
    assert [r["id"] for r in graph.nodes["Question"].collect()] == ["11"]
    assert [(r["src_key"], r["dst_key"]) for r in graph.edges["compose"].collect()] == [("11", "2")]


def test_memberships_collapse_but_attempts_do_not(spark):
    src = sources(
        spark,
        users=[{"id": 1, "email": "e"}], schools=[{"id": 9, "name": "s", "region": "r"}],
        papers=[{"id": 5, "description": "p"}],
        school_users=[{"id": 100, "user_id": 1, "school_id": 9, "role": 0, "stage": 1, "status": 1},
                      {"id": 101, "user_id": 1, "school_id": 9, "role": 0, "stage": 1, "status": 1}],
        users_papers=[{"id": 200, "user_id": 1, "paper_id": 5}, {"id": 201, "user_id": 1, "paper_id": 5}],
    )
    graph = Graph()
    for load in (edu.load_users, edu.load_schools, edu.load_papers, edu.load_study_at, edu.load_takes):
        graph = load(graph, src)
    assert graph.edges["study_at"].count() == 1
    assert graph.edges["takes"].count() == 2
    assert {r["submited_at"] for r in graph.edges["takes"].collect()} == {"unknown"}


def test_has_tag_labels_are_case_sensitive(spark):
    src = sources(
        spark,
        papers=[{"id": 1, "description": "p"}], questions=[{"id": 1, "paper_id": 1, "score": 3}],
        tags=[{"id": 7, "name": "t"}],
        taggings=[{"id": 1, "tag_id": 7, "taggable_type": "Paper", "taggable_id": 1},
                  {"id": 2, "tag_id": 7, "taggable_type": "Paper", "taggable_id": 1},
                  {"id": 3, "tag_id": 7, "taggable_type": "paper", "taggable_id": 1},
                  {"id": 4, "tag_id": 7, "taggable_type": "Answer", "taggable_id": 1},
                  {"id": 5, "tag_id": 7, "taggable_type": None, "taggable_id": 1}],
    )
    graph = Graph()
    for load in (edu.load_papers, edu.load_questions, edu.load_tags, edu.load_has_tag):
        graph = load(graph, src)
    edges = [(r["src_label"], r["src_key"], r["dst_key"]) for r in graph.edges["has_tag"].collect()]
    assert edges == [("Paper", "1", "7")]


def _bank(spark, rows):
    return spark.createDataFrame(rows, QUESTION_BANK_SCHEMA)


def test_shared_concepts_and_incomplete_rows(spark):
    bank = _bank(spark, [
        ("q1", "v", "t", "c", "s1", "k", "p1", "choice", "1"),
        ("q2", "v", "t", "c", "s2", "k", "p2", "choice", "2"),
        ("q3", "v", "t", "c", None, "k2", "p3", "choice", "3"),
    ])
    graph = load_bank(Graph(), bank)
    assert [r["name"] for r in graph.nodes["Concept"].collect()] == ["k"]
    assert graph.edges["concepts"].count() == 2
    assert sorted(r["id"] for r in graph.nodes["Question"].collect()) == ["q1", "q2"]


def test_ambiguous_paths_share_a_textbook(spark):
    bank = _bank(spark, [("q1", "a-b", "c", "ch", "s", "k", "p", "t", "1"),
                         ("q2", "a", "b-c", "ch", "s", "k", "p", "t", "1")])
    assert [r["name"] for r in load_bank(Graph(), bank).nodes["TextBook"].collect()] == ["a-b-c"]


def test_concept_assignment_is_partition_independent(spark):
    questions = spark.createDataFrame([("exam:1",), ("exam:2",), ("bank:3",)], "key string")
    concepts = spark.createDataFrame([("x",), ("y",)], "concept string")
    one = sorted(assign_concepts(questions.coalesce(1), concepts).collect())
    many = sorted(assign_concepts(questions.repartition(5), concepts.repartition(3)).collect())
    assert one == many and len(one) == 3
    empty = spark.createDataFrame([], "concept string")
    assert assign_concepts(questions, empty).count() == 0


def test_rebuild_drops_stale_nodes(spark):
    old = sources(spark, users=[{"id": 1, "name": "A", "email": "e"}])
    new = sources(spark, users=[{"id": 1, "name": "B", "email": "e"}])
    merged = edu.load_users(edu.load_users(Graph(), old), new)
    rebuilt = edu.load_users(Graph(), new)
    assert merged.nodes["User"].count() == 2
    assert rebuilt.nodes["User"].count() == 1


def test_merge_by_key_replaces_the_node(spark):
    rows = spark.createDataFrame([("1", "A", "e"), ("1", "A", "e")], "id string, name string, email string")
    graph = merge_nodes(Graph(), "User", rows, ("id", "name", "email"), key=("id",))
    changed = spark.createDataFrame([("1", "B", "e")], "id string, name string, email string")
    graph = merge_nodes(graph, "User", changed, ("id", "name", "email"), key=("id",))
    assert _users(graph) == [("1", "B", "e")]


def test_null_property_fails_the_merge_when_asked(spark):
    import pytest

    rows = spark.createDataFrame([("1", None)], "id string, email string")
    graph = merge_nodes(Graph(), "User", rows, ("id", "email"), on_null="error")
    with pytest.raises(Exception, match="NULL in a merged property"):
        graph.nodes["User"].collect()


def test_differences_between_copies(spark):
    schema = "id long, text string, n int"
    source = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "a", None), (4, "a", 1), (5, None, None)], schema)
    target = spark.createDataFrame([(1, "a", 1), (2, "", 2), (3, "a", 1), (5, None, None), (6, None, None)], schema)
    found = {r["id"]: (r["difference"], r["changed_columns"]) for r in row_differences(source, target, "t").collect()}
    assert found == {2: ("changed", ["text", "n"]), 3: ("changed", ["n"]), 4: ("missing", []), 6: ("gone", [])}
    assert row_differences(source, source, "t").isEmpty()
