"""Every query with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

import oracle
from strata.plans import (estimates, graph_jobs, graph_merges, hierarchy, insights, publish, reports, snapshots, sync,
                          syllabus, traversal)
from strata.streaming import jobs as streams

CASES = {
    "region_attempts_students": (graph_jobs.region_attempts_students, graph_jobs.REGION_ATTEMPTS_STUDENTS_SQL),
    "latest_version": (snapshots.latest_version, snapshots.LATEST_ANSWERS_SQL),
    "snapshot_users": (snapshots.snapshot_users, snapshots.LATEST_USERS_SQL),
    "snapshot_users_papers": (snapshots.snapshot_users_papers, snapshots.USERS_PAPERS_EXPORT_SQL),
    "snapshot_users_questions": (snapshots.snapshot_users_questions, snapshots.USERS_QUESTIONS_EXPORT_SQL),
    "snapshot_taggings": (snapshots.snapshot_taggings, snapshots.TAGGINGS_EXPORT_SQL),
    "snapshot_as_of": (snapshots.snapshot_as_of, snapshots.SNAPSHOT_AS_OF_SQL),
    "active_papers": (snapshots.active_papers, snapshots.ACTIVE_PAPERS_SQL),
    "nodes_user": (graph_jobs.nodes_user, graph_jobs.NODES_USER_SQL),
    "nodes_school": (graph_jobs.nodes_school, graph_jobs.NODES_SCHOOL_SQL),
    "nodes_paper": (graph_jobs.nodes_paper, graph_jobs.NODES_PAPER_SQL),
    "nodes_question": (graph_jobs.nodes_question, graph_jobs.NODES_QUESTION_SQL),
    "nodes_tag": (graph_jobs.nodes_tag, graph_jobs.NODES_TAG_SQL),
    "edges_compose": (graph_jobs.edges_compose, graph_jobs.EDGES_COMPOSE_SQL),
    "edges_study_at": (graph_jobs.edges_study_at, graph_jobs.EDGES_STUDY_AT_SQL),
    "edges_takes": (graph_jobs.edges_takes, graph_jobs.EDGES_TAKES_SQL),
    "edges_answers": (graph_jobs.edges_answers, graph_jobs.EDGES_ANSWERS_SQL),
    "edges_has_tag": (graph_jobs.edges_has_tag, graph_jobs.EDGES_HAS_TAG_SQL),
    "concept_assignment": (graph_jobs.concept_assignment, graph_jobs.CONCEPT_ASSIGNMENT_SQL),
    "paper_score_summary": (reports.paper_score_summary, reports.PAPER_SCORE_SUMMARY_SQL),
    "question_response_stats": (reports.question_response_stats, reports.QUESTION_RESPONSE_STATS_SQL),
    "daily_activity": (reports.daily_activity, reports.DAILY_ACTIVITY_SQL),
    "teacher_marking_turnaround": (reports.teacher_marking_turnaround, reports.TEACHER_MARKING_TURNAROUND_SQL),
    "progress_distribution": (reports.progress_distribution, reports.PROGRESS_DISTRIBUTION_SQL),
    "tag_count_reconcile": (reports.tag_count_reconcile, reports.TAG_COUNT_RECONCILE_SQL),
    "soft_deleted_summary": (reports.soft_deleted_summary, reports.SOFT_DELETED_SUMMARY_SQL),
    "duplicate_emails": (reports.duplicate_emails, reports.DUPLICATE_EMAILS_SQL),
    "school_enrollment_counts": (reports.school_enrollment_counts, reports.SCHOOL_ENROLLMENT_COUNTS_SQL),
    "user_field_changes": (reports.user_field_changes, reports.USER_FIELD_CHANGES_SQL),
    "users_history_intervals": (reports.users_history_intervals, reports.USERS_HISTORY_INTERVALS_SQL),
    "answered_count_reconcile": (reports.answered_count_reconcile, reports.ANSWERED_COUNT_RECONCILE_SQL),
    "paper_question_totals": (reports.paper_question_totals, reports.PAPER_QUESTION_TOTALS_SQL),
    "paper_score_ranking": (reports.paper_score_ranking, reports.PAPER_SCORE_RANKING_SQL),
    "top_active_students": (reports.top_active_students, reports.TOP_ACTIVE_STUDENTS_SQL),
    "version_churn_stats": (reports.version_churn_stats, reports.VERSION_CHURN_STATS_SQL),
    "hierarchy_nodes": (hierarchy.hierarchy_nodes, hierarchy.HIERARCHY_NODES_SQL),
    "bank_question_nodes": (hierarchy.bank_question_nodes, hierarchy.BANK_QUESTION_NODES_SQL),
    "hierarchy_edges": (hierarchy.hierarchy_edges, hierarchy.HIERARCHY_EDGES_SQL),
    "hierarchy_question_paths": (hierarchy.hierarchy_question_paths, hierarchy.HIERARCHY_QUESTION_PATHS_SQL),
    "question_bank_dedup": (hierarchy.question_bank_dedup, hierarchy.QUESTION_BANK_DEDUP_SQL),
    "concept_question_counts": (hierarchy.concept_question_counts, hierarchy.CONCEPT_QUESTION_COUNTS_SQL),
    "textbook_outline_counts": (hierarchy.textbook_outline_counts, hierarchy.TEXTBOOK_OUTLINE_COUNTS_SQL),
    "hierarchy_closure": (hierarchy.hierarchy_closure, hierarchy.HIERARCHY_CLOSURE_SQL),
    "question_bank_load": (hierarchy.question_bank_load, hierarchy.QUESTION_BANK_LOAD_SQL),
    "sync_config_scan": (sync.sync_config_scan, sync.SYNC_CONFIG_SCAN_SQL),
    "source_scan": (sync.source_scan, sync.SOURCE_SCAN_SQL),
    "incremental_extract": (sync.incremental_extract, sync.INCREMENTAL_EXTRACT_SQL),
    "incremental_extract_id_only": (sync.incremental_extract_id_only, sync.INCREMENTAL_EXTRACT_ID_ONLY_SQL),
    "conform_schema": (sync.conform_schema, sync.CONFORM_SCHEMA_SQL),
    "batch_high_water_mark": (sync.batch_high_water_mark, sync.BATCH_HIGH_WATER_MARK_SQL),
    "append_versions": (sync.append_versions, sync.APPEND_VERSIONS_SQL),
    "upsert_by_key": (sync.upsert_by_key, sync.UPSERT_BY_KEY_SQL),
    "check_unique_keys": (sync.check_unique_keys, sync.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (sync.check_foreign_keys, sync.CHECK_FOREIGN_KEYS_SQL),
    "log_compaction": (sync.log_compaction, sync.LOG_COMPACTION_SQL),
    "csv_export": (publish.csv_export, publish.CSV_EXPORT_SQL),
    "one_hop_neighbors": (traversal.one_hop_neighbors, traversal.ONE_HOP_NEIGHBORS_SQL),
    "co_attempt_pairs": (traversal.co_attempt_pairs, traversal.CO_ATTEMPT_PAIRS_SQL),
    "student_tag_profile": (traversal.student_tag_profile, traversal.STUDENT_TAG_PROFILE_SQL),
    "k_hop_neighbors": (traversal.k_hop_neighbors, traversal.K_HOP_NEIGHBORS_SQL),
    "user_paper_components": (traversal.user_paper_components, traversal.USER_PAPER_COMPONENTS_SQL),
    "merge_nodes_incremental": (graph_merges.merge_nodes_incremental, graph_merges.MERGE_NODES_INCREMENTAL_SQL),
    "bulk_create_nodes": (graph_merges.bulk_create_nodes, graph_merges.BULK_CREATE_NODES_SQL),
    "merge_takes_incremental": (graph_merges.merge_takes_incremental, graph_merges.MERGE_TAKES_INCREMENTAL_SQL),
    "approx_top_questions": (estimates.approx_top_questions, estimates.APPROX_TOP_QUESTIONS_SQL),
    "attempt_profiles": (insights.attempt_profiles, insights.ATTEMPT_PROFILES_SQL),
    "stream_latest_responses": (streams.stream_latest_responses, streams.STREAM_LATEST_RESPONSES_SQL),
    "stream_daily_responses": (streams.stream_daily_responses, streams.STREAM_DAILY_RESPONSES_SQL),
    "stream_attempt_status_counts": (streams.stream_attempt_status_counts, streams.STREAM_ATTEMPT_STATUS_COUNTS_SQL),
    "stream_edges_answers": (streams.stream_edges_answers, streams.STREAM_EDGES_ANSWERS_SQL),
    "difficulty_regrade": (syllabus.difficulty_regrade, syllabus.DIFFICULTY_REGRADE_SQL),
    "school_syllabus_report": (syllabus.school_syllabus_report, syllabus.SCHOOL_SYLLABUS_REPORT_SQL),
}

# progress is JSON text: compare it by value (0.5 equals 0.50, 1 equals 1.0).
JSON_LAST_COLUMN = {"snapshot_users_papers"}


def _json_value(text):
    return None if text is None else json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _normalise(name: str, rows: Counter) -> Counter:
    if name not in JSON_LAST_COLUMN:
        return rows
    return Counter({row[:-1] + (_json_value(row[-1]),): n for row, n in rows.items()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, name, folder):
    fn, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    got = _normalise(name, oracle.spark_rows(fn(spark, root)))
    want = _normalise(name, oracle.duck_rows(root, sql))
    assert got == want, oracle.diff(got, want)
