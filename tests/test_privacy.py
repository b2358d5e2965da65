"""Erasure of users: equal to SQL, final, and careful with answers that others share."""

from __future__ import annotations

import pytest

import oracle
from helpers import log
from strata.plans import privacy
from strata.schemas import LOG_SCHEMAS
from strata.sources.tables import read_table

TABLES = ("users", "school_users", "users_papers", "users_questions", "answers", "taggings")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql_and_a_second_run_changes_nothing(spark, data_dir, folder, tmp_path):
    root, dest = f"{data_dir}/{folder}", str(tmp_path / "once")
    found = oracle.spark_rows(privacy.erase_users(spark, root, dest=dest))
    assert found == oracle.duck_rows(root, privacy.ERASE_USERS_SQL)
    again = privacy.erase_users(spark, dest, dest=str(tmp_path / "twice")).collect()
    assert all(r["erased_rows"] == r["changed_rows"] == 0 for r in again)
    for name in TABLES:
        assert read_table(spark, dest, name).dtypes == read_table(spark, root, name).dtypes


def test_what_others_need_stays(spark, tmp_path):
    tables = {
        "users": [{"id": 1}, {"id": 2}, {"id": 2}, {"id": None}],
        "users_papers": [{"id": 10, "user_id": 2}, {"id": 10, "user_id": 1}, {"id": 11, "user_id": 1, "teacher_id": 2, "level": "a"},
                         {"id": None, "user_id": 2}, {"id": None, "user_id": 1}],
        "users_questions": [{"id": 20, "user_id": 2, "answer_id": 30, "correction_id": 31}, {"id": 21, "user_id": 1, "correction_id": 30}],
        "answers": [{"id": 30}, {"id": 31}, {"id": 31}, {"id": 32}],
        "taggings": [{"taggable_type": "Answer", "taggable_id": 30}, {"taggable_type": "Answer", "taggable_id": 31},
                     {"taggable_type": "UsersPaper", "taggable_id": 10}, {"taggable_type": "user", "taggable_id": 2}],
    }
    root, dest = str(tmp_path / "logs"), str(tmp_path / "erased")
    for name in TABLES:
        log(spark, name, tables.get(name, [])).write.parquet(f"{root}/{name}.parquet")
    counts = {r["table_name"]: tuple(r)[1:] for r in privacy.erase_users(spark, root, [2], dest).collect()}
    assert counts == {"users": (2, 0, 2), "school_users": (0, 0, 0), "users_papers": (3, 1, 2), "users_questions": (1, 0, 1),
                      "answers": (2, 0, 2), "taggings": (2, 0, 2)}
    left = {name: read_table(spark, dest, name).collect() for name in TABLES}
    assert {r["id"] for r in left["answers"]} == {30, 32}  # 30 is also the correction of a response that stays
    attempt = next(r for r in left["users_papers"] if r["id"] == 11)
    assert (attempt["teacher_id"], attempt["level"], attempt["user_id"]) == (None, "a", 1)
    assert set(LOG_SCHEMAS) >= set(TABLES)
