"""Refreshing the stored graph in steps ends in the graph that a rebuild gives."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import functions as F

import oracle
from strata.operators.graph import Graph
from strata.plans import education as edu
from strata.plans.graph_refresh import refresh
from strata.plans.publish import build_into
from strata.plans.snapshots import with_answer_only
from strata.schemas import LOG_SCHEMAS, QUESTION_BANK_SCHEMA
from strata.sources.graph_store import GraphStore
from strata.sources.tables import read_table


def _until(src: edu.Sources, hours: int) -> edu.Sources:
    """The first rows of every log: a share of ``hours`` / 24, by a hash, so that versions also arrive out of order."""
    return edu.Sources(**{f.name: getattr(src, f.name).where(F.pmod(F.xxhash64("sync_id"), F.lit(24)) < hours) for f in fields(src)})


def test_steps_end_where_a_rebuild_does(spark, odd, tmp_path):
    src, bank = edu.Sources.read(spark, odd), read_table(spark, odd, "question_bank")
    store, whole = GraphStore(spark, str(tmp_path / "steps")), GraphStore(spark, str(tmp_path / "whole"))
    build_into(_until(src, 18), bank, Graph(), store)
    before = {r["element"]: r["count"] for r in refresh(store, _until(src, 18), {}).collect()}
    done = 18
    for hours in (23, 24):
        logs = _until(src, hours)
        arrived = {f.name: getattr(logs, f.name).where(F.pmod(F.xxhash64("sync_id"), F.lit(24)) >= done) for f in fields(src)}
        rows = refresh(store, logs, arrived).collect()
        assert {r["element"]: r["count"] - r["added"] + r["removed"] for r in rows} == before
        assert sum(r["removed"] for r in rows) > 0
        before, done = {r["element"]: r["count"] for r in rows}, hours
    build_into(src, bank, Graph(), whole)
    want, found = whole.read(), store.read()
    for tables, others in ((want.nodes, found.nodes), (want.edges, found.edges)):
        assert tables.keys() == others.keys()
        for name, table in tables.items():
            assert oracle.spark_rows(others[name].select(table.columns)) == oracle.spark_rows(table), name


def test_a_response_that_loses_its_answer_loses_its_edge(spark, tmp_path):
    def log(name, *rows):
        schema = LOG_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)

    # Made up for the test: two responses of one user, the first of which is synced again without its answer.
    responses = [{"sync_id": i, "id": i, "user_id": 1, "question_id": 1, "answer_id": i, "score": 2} for i in (1, 2)]
    tables = {f.name: log(f.name) for f in fields(edu.Sources)} | {
        "users": log("users", {"sync_id": 1, "id": 1, "name": "A", "email": "a@example.com"}),
        "papers": log("papers", {"sync_id": 1, "id": 1, "description": "P"}),
        "questions": log("questions", {"sync_id": 1, "id": 1, "paper_id": 1, "score": 5}),
        "answers": log("answers", *[{"sync_id": i, "id": i, "writing": f"text {i}"} for i in (1, 2)]),
        "users_questions": log("users_questions", *responses)}
    store = GraphStore(spark, str(tmp_path / "graph"))
    build_into(edu.Sources(**tables), spark.createDataFrame([], QUESTION_BANK_SCHEMA), Graph(), store)
    late = log("users_questions", responses[0] | {"sync_id": 3, "answer_id": None})
    tables["users_questions"] = tables["users_questions"].unionByName(late)
    found = {r["element"]: (r["added"], r["removed"], r["count"]) for r in refresh(store, edu.Sources(**tables), {"users_questions": late}).collect()}
    assert found["answers"] == (0, 1, 1)
    assert [r["id"] for r in store.read().edges["answers"].collect()] == ["2"]


def test_searches_for_touched_responses_shuffle_little(spark, odd):
    """Rows without an answer hold nothing but their ids when the log is shuffled, and their number stays."""
    log = read_table(spark, odd, "users_questions")
    narrow = with_answer_only(log)
    assert narrow.dtypes == log.dtypes and narrow.count() == log.count()
    others = [c for c in log.columns if c not in ("sync_id", "id", "answer_id")]
    assert narrow.where("answer_id is null").where(F.coalesce(*[F.col(c).cast("string") for c in others]).isNotNull()).count() == 0
    assert oracle.spark_rows(narrow.where("answer_id is not null")) == oracle.spark_rows(log.where("answer_id is not null"))
