"""Streams over tables stored as folders of part files, which is how Spark writes them."""

from __future__ import annotations

import os

import pytest

from strata.streaming import jobs


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    source, target = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("parts"))
    for name in os.listdir(source):
        if name.split(".")[0] in ("users", "questions", "papers", "answers", "users_questions", "users_papers"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{target}/{name}")
    return source, target


@pytest.mark.parametrize("job", [jobs.stream_latest_responses, jobs.stream_daily_responses, jobs.stream_attempt_status_counts,
                                 jobs.stream_edges_answers, jobs.stream_sync_append])
def test_part_files_give_the_rows_of_one_file(spark, folders, job):
    one, parts = (sorted(map(str, job(spark, folder).drop("sync_id").collect())) for folder in folders)
    assert one and parts == one
