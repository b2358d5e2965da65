"""Sync runs over a tiny data set built here: cursors, repeated runs and restarts after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import day, log
from strata.operators.quality import dangling_references, missing_parents
from strata.plans.sync import StopRequested, run_feeds
from strata.schemas import CONFIGURATION_SCHEMA, LOG_SCHEMAS
from strata.sources.version_store import VersionStore

RUN1 = dt.datetime(2024, 2, 1)
RUN2 = dt.datetime(2024, 3, 1)


def _write_folder(spark, folder, config_rows, papers_rows, tags_rows):
    spark.createDataFrame(config_rows, CONFIGURATION_SCHEMA).write.parquet(f"{folder}/configuration.parquet")
    log(spark, "papers", papers_rows).write.parquet(f"{folder}/papers.parquet")
    log(spark, "tags", tags_rows).write.parquet(f"{folder}/tags.parquet")


PAPER_COLUMNS = ["id", "description", "updated_at"]


@pytest.fixture()
def folder(spark, tmp_path):
    root = str(tmp_path / "data")
    config = [
        (1, "DB", "papers", PAPER_COLUMNS, "papers", None, None),
        (2, "DB", "tags", ["id", "name"], "tags", 1, None),
        (3, "DB", "papers", ["id", "description"], "paper_titles", 100, dt.datetime(2024, 1, 10)),
    ]
    papers = [{"id": i, "description": f"p{i}", "updated_at": day("2024-01-05")} for i in (3, 1, 2)]
    papers.append({"id": 5, "description": "changed", "updated_at": day("2024-01-20")})
    tags = [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}, {"id": None, "name": "n"}]
    _write_folder(spark, root, config, papers, tags)
    return root


def _rows(df):
    return {r["feed_id"]: r.asDict() for r in df.collect()}


def test_first_run_loads_everything_with_dense_sync_ids(spark, folder, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    out = _rows(run_feeds(spark, folder, store, RUN1))
    assert out[1]["rows_appended"] == 4 and (out[1]["first_sync_id"], out[1]["last_sync_id"]) == (1, 4)
    papers = store.read("papers", LOG_SCHEMAS["papers"]).orderBy("sync_id").collect()
    assert [r["id"] for r in papers] == [1, 2, 3, 5]
    # tags: cursor 1 keeps id 2 and the NULL id (no updated_at, so the id test alone decides: NULL fails it)
    assert out[2]["rows_appended"] == 1 and out[2]["last_id"] == 2
    assert out[1]["last_fetch"] == RUN1


def test_cursor_never_moves_back_and_empty_batches_advance_time(spark, folder, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    first = _rows(run_feeds(spark, folder, store, RUN1))
    # feed 3: cursor 100 and 2024-01-10; only the update of id 5 is extracted
    assert first[3]["rows_appended"] == 1 and first[3]["last_id"] == 100
    second = _rows(run_feeds(spark, folder, store, RUN2))
    assert second[3]["rows_appended"] == 0 and second[3]["last_id"] == 100
    assert second[3]["last_fetch"] == RUN2 and second[3]["first_sync_id"] is None
    assert second[1]["rows_appended"] == 0
    history = store.runs().where(F.col("feed_id") == 3).count()
    assert history == 2  # earlier cursors stay readable


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_restart_after_a_stop_equals_one_run(spark, folder, tmp_path, stop_at):
    clean = VersionStore(spark, str(tmp_path / "clean"))
    want = _rows(run_feeds(spark, folder, clean, RUN1))
    store = VersionStore(spark, str(tmp_path / "stopped"))
    calls = []

    def stop(feed):
        calls.append(feed.id)
        if len(calls) == stop_at:
            raise StopRequested()

    with pytest.raises(StopRequested):
        run_feeds(spark, folder, store, RUN1, on_batch_written=stop)
    got = _rows(run_feeds(spark, folder, store, RUN1))
    assert got == want
    for table in ("papers", "tags", "paper_titles"):
        schema = LOG_SCHEMAS["papers" if table == "paper_titles" else table]
        assert sorted(store.read(table, schema).collect()) == sorted(clean.read(table, schema).collect())


def test_cursor_advance_and_backlog_agree_with_a_sync_run(spark, sf001):
    from strata.plans import sync

    run = {r["feed_id"]: r for r in sync.sync_all_feeds(spark, sf001).collect()}
    cursors = {r["id"]: r for r in sync.advance_cursor(spark, sf001).collect()}
    backlog = {r["feed_id"]: r for r in sync.feed_backlog(spark, sf001).collect()}
    assert set(run) == set(cursors) == set(backlog)
    for feed_id, row in run.items():
        assert cursors[feed_id]["last_id"] == row["last_id"]
        assert cursors[feed_id]["last_fetch"] == row["last_fetch"]
        assert backlog[feed_id]["pending_rows"] == row["rows_appended"]


def test_cursors_do_not_depend_on_the_session_time_zone(spark, sf001):
    from strata.plans import sync

    def snapshot():
        extracted = sync.incremental_extract(spark, sf001).count()
        cursors = sorted(tuple(r) for r in sync.advance_cursor(spark, sf001).collect())
        return extracted, cursors

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_sync_then_snapshot_equals_the_source(spark, folder, tmp_path):
    from strata.operators.snapshot import latest

    store = VersionStore(spark, str(tmp_path / "store"))
    run_feeds(spark, folder, store, RUN1)
    synced = latest(store.read("papers", LOG_SCHEMAS["papers"])).select(*PAPER_COLUMNS)
    source = spark.read.parquet(f"{folder}/papers.parquet").select(*PAPER_COLUMNS)
    assert sorted(synced.collect()) == sorted(source.collect())


def test_missing_parents_are_found_by_value_and_not_by_row(spark):
    child = spark.createDataFrame([(i, 7) for i in range(50)] + [(50, 8), (51, None), (None, 9), (52, 9)], "id long, parent_id int")
    parent = spark.createDataFrame([(7,), (7,), (None,)], "id long")
    missing = missing_parents(child, "parent_id", parent)
    assert "Join" not in missing._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, missing.collect())) == [("parent_id", 8), ("parent_id", 9)]
    found = {tuple(r) for r in dangling_references(child, missing, ["parent_id"], "child").collect()}
    assert found == {("child", "parent_id", 50, 8), ("child", "parent_id", None, 9), ("child", "parent_id", 52, 9)}
