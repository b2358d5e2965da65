"""Analyses worked through by hand on a few made-up rows."""

from __future__ import annotations

import os

import pytest
from helpers import day, log

from strata.plans import insights
from strata.schemas import LOG_TABLES


@pytest.fixture
def tables(spark, tmp_path):
    """Writes the given rows as version logs and returns their folder; tables not given are empty."""
    def write(**rows):
        for table in LOG_TABLES:
            log(spark, table, rows.get(table, [])).write.parquet(os.path.join(str(tmp_path), f"{table}.parquet"))
        return str(tmp_path)
    return write


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tags_that_questions_share(spark, tables):
    tagged = [(1, 10), (2, 10), (2, 10), (1, 11), (2, 11), (3, 11), (9, 10), (1, 99)]
    root = tables(questions=[{"id": 10}, {"id": 11}], tags=[{"id": 1, "name": "a"}, {"id": 2, "name": None}, {"id": 3, "name": "A"}],
                  taggings=[{"id": i, "tag_id": t, "taggable_type": "Question", "taggable_id": q} for i, (t, q) in enumerate(tagged)]
                  + [{"id": 50, "tag_id": 3, "taggable_type": "question", "taggable_id": 10}])
    found = {(r["tag_a"], r["tag_b"]): (r["name_a"], r["name_b"], r["questions"]) for r in insights.tag_cooccurrence(spark, root).collect()}
    assert found == {(1, 2): ("a", None, 2), (1, 3): ("a", "A", 1), (2, 3): (None, "A", 1)}


def test_answers_rewritten_after_marking(spark, tables):
    root = tables(
        users_papers=[{"id": 1, "corrected_at": day("2022-01-10")}],
        users_questions=[{"id": 5, "users_paper_id": 1, "answer_id": 7}, {"id": 6, "users_paper_id": 2, "answer_id": 7}],
        answers=[{"id": 7, "writing": "a", "updated_at": day("2022-02-01")}, {"id": 7, "writing": "a", "updated_at": day("2022-02-02")},
                 {"id": 7, "writing": None, "updated_at": day("2022-01-10")}, {"id": 7, "writing": "", "updated_at": day("2022-01-11")}])
    assert rows(insights.answer_rewrites(spark, root)) == [(5, 7, 4, day("2022-01-10"), day("2022-01-11"), None, "")]


def test_copied_answers_ignore_white_space(spark, tables):
    texts = {1: "a b", 2: "ab\r\n", 3: "a　b", 4: "A b", 5: " ", 6: "\n"}
    root = tables(users_questions=[{"id": i, "user_id": i % 3, "question_id": 1, "answer_id": i} for i in texts],
                  answers=[{"id": i, "writing": t} for i, t in texts.items()])
    assert rows(insights.copied_answers(spark, root)) == [(1, 1, 1, 1, 3), (1, 2, 2, 1, 3), (1, 3, 0, 1, 3)]


def test_retention_by_first_month(spark, tables):
    dates = [(1, "2021-11-30"), (1, "2022-01-01"), (2, "2021-11-02"), (2, "2021-11-03"), (3, "2022-01-09")]
    root = tables(users_questions=[{"id": i, "user_id": u, "created_at": day(d)} for i, (u, d) in enumerate(dates)])
    assert rows(insights.retention_cohorts(spark, root)) == [
        (day("2021-11-01"), 0, 2, 2, 1.0), (day("2021-11-01"), 2, 1, 2, 0.5), (day("2022-01-01"), 0, 1, 1, 1.0)]


def test_discrimination_is_the_correlation_with_the_rest(spark, tables):
    scores = [(1, 1, 5), (1, 2, 9), (2, 1, 0), (2, 2, 1), (3, 1, 3), (3, 2, 5), (4, 1, 7)]
    root = tables(users_questions=[{"id": i, "users_paper_id": p, "question_id": q, "score": s} for i, (p, q, s) in enumerate(scores)]
                  + [{"id": 20, "users_paper_id": 3, "question_id": 3, "score": 0}])
    found = {r["question_id"]: (r["responses"], r["discrimination"]) for r in insights.question_discrimination(spark, root).collect()}
    assert found[1] == (3, pytest.approx(0.993399)) and found[2][0] == 3 and found[3] == (1, None)


def test_practice_is_on_the_weakest_concept(spark, sf001):
    mastery = {}
    for r in insights.student_concept_mastery(spark, sf001).collect():
        mastery.setdefault(r["user_id"], []).append((r["mastery"], -r["available"], r["concept"].encode()))
    bank = {}
    for r in spark.read.parquet(f"{sf001}/question_bank.parquet").dropna().collect():
        bank.setdefault(r["knowledge_point"], set()).add(r["id"])
    plan = {}
    for r in insights.practice_plan(spark, sf001).collect():
        plan.setdefault((r["user_id"], r["concept"], r["mastery"]), {})[r["position"]] = r["question_id"]
    assert {(user, concept.encode()) for user, concept, _ in plan} == {(user, min(rows)[2]) for user, rows in mastery.items()}
    for (user, concept, share), chosen in plan.items():
        assert share == min(mastery[user])[0]
        assert sorted(chosen) == list(range(1, min(5, len(bank[concept])) + 1))
        assert len(set(chosen.values())) == len(chosen) and set(chosen.values()) <= bank[concept]


def test_profiles_are_those_of_the_day(spark, tables):
    root = tables(
        users=[{"id": 1, "grade": "7", "updated_at": day("2022-01-01")}, {"id": 1, "grade": "8", "updated_at": day("2022-03-01")},
               {"id": 1, "grade": None, "updated_at": day("2022-03-01")}, {"id": 1, "grade": "9"}, {"grade": "0", "updated_at": day("2021-01-01")}],
        users_papers=[{"id": i, "user_id": u, "submited_at": d and day(d)} for i, u, d in
                      [(1, 1, "2021-12-31"), (2, 1, "2022-01-01"), (3, 1, "2022-02-28"), (4, 1, "2022-03-01"), (5, None, "2022-03-01"),
                       (6, 9, "2022-03-01"), (7, 1, None), (8, 1, "2022-03-01")]])
    found = {r["id"]: (r["profile_sync_id"], r["grade"]) for r in insights.attempt_profiles(spark, root).collect()}
    assert found == {1: (None, None), 2: (1, "7"), 3: (1, "7"), 4: (3, None), 5: (None, None), 6: (None, None), 8: (3, None)}
