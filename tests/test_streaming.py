"""Streaming jobs fed by several files (several micro-batches, arrival order not tied to sync_id)."""

from __future__ import annotations

import os
import shutil

import pytest

import oracle
from strata.streaming import jobs as streams


def _split_table(spark, src_root, table, dest, parts=3):
    """Write ``table`` as ``parts`` files in shuffled row order, as ``<table>-<n>.parquet``."""
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    shuffled = df.withColumn("_part", (streams.F.rand(11) * parts).cast("int"))
    for i in range(parts):
        staging = os.path.join(dest, f"_staging_{table}_{i}")
        shuffled.where(f"_part = {i}").drop("_part").coalesce(1).write.parquet(staging)
        part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
        shutil.move(os.path.join(staging, part), os.path.join(dest, f"{table}-{i}.parquet"))
    return dest


@pytest.fixture(scope="module")
def split_root(spark, tmp_path_factory, sf001):
    dest = str(tmp_path_factory.mktemp("split"))
    for table in ("users_questions", "users_papers", "answers"):
        _split_table(spark, sf001, table, dest)
    for table in ("users", "papers", "questions", "schools", "school_users", "tags", "taggings"):
        shutil.copy(f"{sf001}/{table}.parquet", f"{dest}/{table}.parquet")
    return dest


@pytest.mark.parametrize("name,sql", [
    ("stream_latest_responses", streams.STREAM_LATEST_RESPONSES_SQL),
    ("stream_daily_responses", streams.STREAM_DAILY_RESPONSES_SQL),
    ("stream_attempt_status_counts", streams.STREAM_ATTEMPT_STATUS_COUNTS_SQL),
    ("stream_edges_answers", streams.STREAM_EDGES_ANSWERS_SQL),
])
def test_many_micro_batches_give_the_batch_answer(spark, split_root, sf001, name, sql, tmp_path):
    fn = getattr(streams, name)
    if name == "stream_latest_responses":
        got = streams.maintain_latest(spark, split_root, "users_questions", str(tmp_path), files_per_trigger=1)
    else:
        got = fn(spark, split_root, work=str(tmp_path), files_per_trigger=1)
    assert oracle.spark_rows(got) == oracle.duck_rows(sf001, sql)


def test_sync_append_is_a_dense_multiset_copy(spark, split_root, sf001, tmp_path):
    out = streams.stream_sync_append(spark, split_root, work=str(tmp_path), files_per_trigger=1)
    rows = out.collect()
    assert sorted(r["sync_id"] for r in rows) == list(range(1, len(rows) + 1))
    source = spark.read.parquet(f"{sf001}/users_papers.parquet").drop("sync_id")
    assert oracle.spark_rows(out.drop("sync_id")) == oracle.spark_rows(source)


def test_resume_after_stop_counts_nothing_twice(spark, split_root, sf001, tmp_path):
    partial = tmp_path / "arriving"
    partial.mkdir()
    names = sorted(n for n in os.listdir(split_root) if n.startswith("users_questions-"))
    shutil.copy(os.path.join(split_root, names[0]), partial / names[0])
    work = str(tmp_path / "work")
    streams.stream_daily_responses(spark, str(partial), work=work, files_per_trigger=1)
    for name in names[1:]:
        shutil.copy(os.path.join(split_root, name), partial / name)
    got = streams.stream_daily_responses(spark, str(partial), work=work, files_per_trigger=1)
    assert oracle.spark_rows(got) == oracle.duck_rows(sf001, streams.STREAM_DAILY_RESPONSES_SQL)


def _write_file(spark, df, dest, name):
    staging = os.path.join(dest, f"_staging_{name}")
    df.coalesce(1).write.parquet(staging)
    part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
    shutil.move(os.path.join(staging, part), os.path.join(dest, name))


def test_answers_edges_follow_moves_late_answers_and_stale_versions(spark, tmp_path):
    from helpers import log

    folder = str(tmp_path / "data")
    os.makedirs(folder)
    _write_file(spark, log(spark, "users", [{"id": 1, "email": "u1@example.com"}]), folder, "users.parquet")
    _write_file(spark, log(spark, "papers", [{"id": 1, "description": "p"}]), folder, "papers.parquet")
    _write_file(spark, log(spark, "questions", [{"id": 10, "paper_id": 1, "score": 5}]), folder, "questions.parquet")

    def responses(rows):
        return log(spark, "users_questions", [{"user_id": 1, "question_id": 10, "score": 2, **r} for r in rows])

    # Arrival order, one file per micro-batch (made-up rows for the test).
    _write_file(spark, responses([{"sync_id": 1, "id": 100, "answer_id": 5},
                                  {"sync_id": 2, "id": 101, "answer_id": 7}]), folder, "users_questions-0.parquet")
    _write_file(spark, log(spark, "answers", [{"sync_id": 1, "id": 5, "writing": "a5 old"}]), folder,
                "answers-0.parquet")
    _write_file(spark, responses([{"sync_id": 3, "id": 100, "answer_id": 6}]), folder, "users_questions-1.parquet")
    _write_file(spark, log(spark, "answers", [{"sync_id": 2, "id": 6, "writing": "a6 old"},
                                              {"sync_id": 3, "id": 5, "writing": "a5 new"}]), folder,
                "answers-1.parquet")
    _write_file(spark, responses([{"sync_id": 4, "id": 101, "answer_id": None},
                                  {"sync_id": 5, "id": 102, "answer_id": 6}]), folder, "users_questions-2.parquet")
    _write_file(spark, log(spark, "answers", [{"sync_id": 4, "id": 6, "writing": "a6 new"}]), folder,
                "answers-2.parquet")
    _write_file(spark, responses([{"sync_id": 0, "id": 100, "answer_id": 5}]), folder, "users_questions-3.parquet")

    out = streams.stream_edges_answers(spark, folder, work=str(tmp_path / "work"), files_per_trigger=1)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("100", "1", "10", "a6 new", "2"), ("102", "1", "10", "a6 new", "2")]


@pytest.fixture
def state_operators(monkeypatch):
    """What Spark reports of the stateful operators of each micro-batch that runs during a test."""
    seen = []

    def run(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        seen.extend(operator for progress in query.recentProgress for operator in progress["stateOperators"])

    monkeypatch.setattr(streams, "run_to_end", run)
    return seen


def test_answers_edges_call_no_python_per_response(spark, split_root, sf001, tmp_path, state_operators):
    got = streams.stream_edges_answers(spark, split_root, work=str(tmp_path))
    assert oracle.spark_rows(got) == oracle.duck_rows(sf001, streams.STREAM_EDGES_ANSWERS_SQL)
    assert {operator["operatorName"] for operator in state_operators} == {"symmetricHashJoin"}


def test_status_counts_keep_one_state_for_many_attempts(spark, tmp_path, state_operators):
    from helpers import log

    # Made-up attempts: every id twice, then a few without an id or with a negative one.
    rows = [{"id": i, "status": 0} for i in range(2500)] + [{"id": i, "status": i % 2 or None} for i in range(2500)]
    rows += [{"id": None, "status": 3}, {"id": None, "status": 4}, {"id": -1, "status": 4}, {"id": 2**62 + 1, "status": 5}]
    folder = str(tmp_path)
    for n, part in enumerate((rows[2000:], rows[:2000])):
        stamped = [{"sync_id": i, **row} for i, row in enumerate(part, start=1 if n else 2001)]
        _write_file(spark, log(spark, "users_papers", stamped), folder, f"users_papers-{n}.parquet")
    got = streams.stream_attempt_status_counts(spark, folder, work=f"{folder}/work", files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == {(None, 1250), (1, 1250), (4, 2), (5, 1)}
    assert max(operator["numRowsTotal"] for operator in state_operators) == 6
