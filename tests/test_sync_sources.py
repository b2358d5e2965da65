"""Where a sync reads from, and that its cursors don't depend on the clock."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import graph_jobs, hierarchy, sync
from strata.schemas import LOG_SCHEMAS
from strata.sources.graph_store import GraphStore
from strata.sources.version_store import VersionStore

CONFIGURATION = ("id long, source_db string, source_table_name string, source_columns array<string>, target_table string, "
                 "last_id long, last_fetch timestamp_ntz")


def folder(spark, path, feeds, ids):
    spark.createDataFrame(feeds, CONFIGURATION).write.mode("overwrite").parquet(f"{path}/configuration.parquet")
    schema = LOG_SCHEMAS["tags"]
    spark.createDataFrame([(i, i, f"{path[-3:]}{i}", 0) for i in ids], schema).write.mode("overwrite").parquet(f"{path}/tags.parquet")


def test_feeds_read_the_database_they_name(spark, tmp_path):
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    columns = ["id", "name", "tagging_count"]
    feeds = [(1, "A", "tags", columns, "tags", None, None), (2, "B", "tags", columns, "tags", None, None)]
    folder(spark, one, feeds, [1, 2])
    folder(spark, two, feeds, [3])
    store = VersionStore(spark, f"{tmp_path}/store")
    sources = {"B": lambda table: spark.read.parquet(f"{two}/{table}.parquet")}
    sync.run_feeds(spark, one, store, sources=sources, transform=lambda feed, rows: rows.where("id != 2"))
    stored = store.read("tags", LOG_SCHEMAS["tags"]).select("sync_id", "name").collect()
    assert sorted(map(tuple, stored)) == [(1, "one1"), (2, "two3")]


def test_a_clock_set_back_repeats_no_row(spark, tmp_path):
    root = f"{tmp_path}/one"
    feed = [(1, "A", "tags", ["id", "name"], "tags", None, None)]
    store = VersionStore(spark, f"{tmp_path}/store")
    for run, last in enumerate((100, 200, 200)):
        folder(spark, root, feed, range(1, last + 1))
        sync.run_feeds(spark, root, store, dt.datetime(2023, 10, 29, 2, 50) - run * dt.timedelta(minutes=40))
    assert store.read("tags", LOG_SCHEMAS["tags"]).count() == 200


def test_appended_batches_continue_each_other(spark, sf001, tmp_path):
    first = sync.append_versions(spark, sf001, "2023-06-01", str(tmp_path))
    second = sync.append_versions(spark, sf001, "2023-07-01", str(tmp_path))
    ids = [r[0] for r in first.select("sync_id").union(second.select("sync_id")).collect()]
    assert len(ids) == len(set(ids)) > 0 and second.agg({"sync_id": "min"}).first()[0] == max(r[0] for r in first.select("sync_id").collect()) + 1
    assert VersionStore(spark, str(tmp_path)).read("users_questions", LOG_SCHEMAS["users_questions"]).count() == len(ids)


def test_missing_targets_are_created_with_their_source_schema(spark, sf001, tmp_path):
    made = sync.ensure_table(spark, sf001, str(tmp_path)).collect()
    store = VersionStore(spark, str(tmp_path))
    for table in {r["target_table"] for r in made}:
        assert store.exists(table)
    contacts = [r["column_name"] for r in sorted(made, key=lambda r: r["position"]) if r["target_table"] == "users_contacts"]
    assert contacts == LOG_SCHEMAS["users"].fieldNames()


@pytest.mark.parametrize("load", [graph_jobs.concept_assignment, hierarchy.question_bank_load])
def test_loading_again_adds_nothing(spark, sf001, tmp_path, load):
    first = sorted(map(tuple, load(spark, sf001, store_root=str(tmp_path)).collect()))
    stored = {n: t.count() for n, t in GraphStore(spark, str(tmp_path)).read().edges.items()}
    assert sorted(map(tuple, load(spark, sf001, store_root=str(tmp_path)).collect())) == first
    assert {n: t.count() for n, t in GraphStore(spark, str(tmp_path)).read().edges.items()} == stored
