"""Declared schemas of the version logs, the sync configuration and the question bank.

Keys are BIGINT, enum codes INT, audit times DATE, money DECIMAL(18,2) and JSON is
kept as text.  Every version log starts with ``sync_id`` (the surrogate that orders
versions) and ``id`` (the business key).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "decimal": T.DecimalType(18, 2),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_AUDIT_CUD = "created_at date, updated_at date, deleted_at date"

LOG_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        "sync_id bigint, id bigint, email string, name string, phone string, promote_activated date, "
        "school string, school_region string, grade string, career string, industry string, banbie string, "
        "remark string, created_at date, updated_at date"
    ),
    "papers": _schema(f"sync_id bigint, id bigint, description string, {_AUDIT_CUD}"),
    "questions": _schema(
        f"sync_id bigint, id bigint, score int, kind int, paper_pageable_type int, paper_id bigint, {_AUDIT_CUD}"
    ),
    "tags": _schema("sync_id bigint, id bigint, name string, tagging_count int"),
    "taggings": _schema(
        "sync_id bigint, id bigint, tag_id bigint, taggable_type string, taggable_id bigint, created_at date"
    ),
    "answers": _schema(f"sync_id bigint, id bigint, writing string, {_AUDIT_CUD}"),
    "users_questions": _schema(
        "sync_id bigint, id bigint, score int, kind int, paper_pageable_type int, user_id bigint, "
        f"question_id bigint, users_paper_id bigint, answer_id bigint, correction_id bigint, {_AUDIT_CUD}"
    ),
    "users_papers": _schema(
        "sync_id bigint, id bigint, score decimal, accumulate_score decimal, level string, status int, "
        "meta string, submited_at date, corrected_at date, answered_count int, teacher_id bigint, "
        "audit_teacher_id bigint, user_id bigint, paper_id bigint, browser string, " + _AUDIT_CUD
    ),
    "schools": _schema("sync_id bigint, id bigint, name string, region string, created_at date, updated_at date"),
    "school_users": _schema(
        "sync_id bigint, id bigint, school_id bigint, user_id bigint, role int, status int, stage int, "
        "created_at date, updated_at date"
    ),
}

LOG_TABLES: tuple[str, ...] = (
    "users", "schools", "school_users", "papers", "questions",
    "tags", "taggings", "answers", "users_questions", "users_papers",
)

CONFIGURATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("source_table_name", T.StringType()),
    T.StructField("source_columns", T.ArrayType(T.StringType())),
    T.StructField("target_table", T.StringType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("last_fetch", T.TimestampNTZType()),
])

QUESTION_BANK_COLUMNS: tuple[str, ...] = (
    "id", "textbook_version", "textbook", "chapter", "subchapter",
    "knowledge_point", "problem", "question_type", "difficulty",
)
QUESTION_BANK_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in QUESTION_BANK_COLUMNS])


def source_schema(table: str) -> T.StructType:
    """Schema of a source table: its log schema without ``sync_id``."""
    return T.StructType([f for f in LOG_SCHEMAS[table].fields if f.name != "sync_id"])


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a type, as in ``bigint`` or ``decimal(18,2)``."""
    return data_type.simpleString()
