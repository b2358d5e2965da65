"""The education platform's property graph, declared as loads of the generic graph operators.

Nodes: User, School, Paper, Question (exam questions; the question bank adds its own
Question nodes), Tag.  Edges: study_at (User->School), takes (User-Paper, matched in
either direction), compose (Question->Paper), answers (User->Question) and has_tag
(any label->Tag, the label named by each tagging row).

Property values are text, as they would be after a CSV hand-off: integers in plain
decimal, decimals with two places, dates yyyy-MM-dd.  Each load reads latest-version
snapshots, so stale versions never reach the graph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import as_text, text_or
from strata.operators.graph import Direct, Graph, Lookup, merge_edges, merge_nodes
from strata.operators.snapshot import latest
from strata.plans.snapshots import (USERS_PAPERS_EXPORT_COLUMNS, taggings_export, users_papers_export,
                                    users_questions_export)
from strata.schemas import LOG_SCHEMAS
from strata.sources.csv import read_csv
from strata.sources.tables import read_table

USER_PROPS = ("id", "name", "email")
SCHOOL_PROPS = ("id", "name", "region")
PAPER_PROPS = ("id", "name")
QUESTION_PROPS = ("id", "paper_id", "content", "score")
TAG_PROPS = ("id", "name")
STUDY_AT_PROPS = ("role", "stage", "status")
TAKES_PROPS = ("id", "paper_id", "user_id", "score", "accumulate_score", "submited_at", "corrected_at", "teacher_id")
TAKES_PROPS_OUT = ("id", "user_id", "paper_id", "score", "accumulate_score", "submited_at", "corrected_at",
                   "teacher_id")
ANSWERS_PROPS = ("id", "writing", "score")
TAGGABLE_LABELS = ("User", "School", "Paper", "Question", "Tag")



# Exam questions are the Question nodes that carry a paper_id; bank questions never do.
EXAM_ONLY = {"Question": "paper_id"}


@dataclass(frozen=True)
class Sources:
    """The version logs the graph is built from."""

    users: DataFrame
    schools: DataFrame
    school_users: DataFrame
    papers: DataFrame
    questions: DataFrame
    tags: DataFrame
    taggings: DataFrame
    answers: DataFrame
    users_questions: DataFrame
    users_papers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, tables=None) -> "Sources":
        """The logs under ``root``; with ``tables``, only those are read and the others are empty."""
        wanted = set(cls.__dataclass_fields__) if tables is None else set(tables)
        return cls(**{
            name: read_table(spark, root, name) if name in wanted else spark.createDataFrame([], LOG_SCHEMAS[name])
            for name in cls.__dataclass_fields__
        })

    def snapshot(self, name: str) -> DataFrame:
        """The latest version per id of a log."""
        return latest(getattr(self, name))

    def attempts(self) -> DataFrame:
        return users_papers_export(self.users_papers)

    def responses(self) -> DataFrame:
        return users_questions_export(self.users_questions, self.answers)

    def tag_links(self) -> DataFrame:
        return taggings_export(self.taggings, self.tags)


@dataclass(frozen=True)
class ExportedFiles:
    """The same snapshots, read back from the CSV exports in ``folder`` and fitted to the types that they had."""

    spark: SparkSession
    folder: str

    def snapshot(self, name: str, *more: str) -> DataFrame:
        fields = LOG_SCHEMAS[name].fields + [T.StructField(c, T.StringType()) for c in more]
        return read_csv(self.spark, f"{self.folder}/{name}", T.StructType(fields))

    def attempts(self) -> DataFrame:
        return self.snapshot("users_papers", "progress").select(*USERS_PAPERS_EXPORT_COLUMNS, "progress")

    def responses(self) -> DataFrame:
        return self.snapshot("users_questions", "writing")

    def tag_links(self) -> DataFrame:
        return self.snapshot("taggings", "name")


# --- row builders: snapshot -> property rows -----------------------------------------------------


def user_rows(snap: DataFrame) -> DataFrame:
    return snap.select(as_text("id").alias("id"), text_or("name", "").alias("name"), as_text("email").alias("email"))


def school_rows(snap: DataFrame) -> DataFrame:
    return snap.select(*[as_text(c).alias(c) for c in SCHOOL_PROPS])


def paper_rows(snap: DataFrame) -> DataFrame:
    snap = snap.where(F.col("description").isNotNull())
    return snap.select(as_text("id").alias("id"), F.col("description").alias("name"))


def question_rows(snap: DataFrame) -> DataFrame:
    snap = snap.where(F.col("score").isNotNull() & F.col("paper_id").isNotNull())
    content = F.col("content") if "content" in snap.columns else F.lit(None).cast("string")
    return snap.select(
        as_text("id").alias("id"), as_text("paper_id").alias("paper_id"),
        F.coalesce(content, F.lit("")).alias("content"), as_text("score").alias("score"),
    )


def tag_rows(snap: DataFrame) -> DataFrame:
    return snap.select(*[as_text(c).alias(c) for c in TAG_PROPS])


def study_at_rows(snap: DataFrame) -> DataFrame:
    return snap.select(
        as_text("user_id").alias("user_id"), as_text("school_id").alias("school_id"),
        *[as_text(c).alias(c) for c in STUDY_AT_PROPS],
    )


def takes_rows(export: DataFrame) -> DataFrame:
    # The export has no submission or correction dates, so those properties take their default.
    submitted = F.col("submited_at") if "submited_at" in export.columns else F.lit(None)
    corrected = F.col("corrected_at") if "corrected_at" in export.columns else F.lit(None)
    return export.select(
        as_text("id").alias("id"), as_text("paper_id").alias("paper_id"), as_text("user_id").alias("user_id"),
        text_or("score", "unknown").alias("score"), text_or("accumulate_score", "unknown").alias("accumulate_score"),
        text_or(submitted, "unknown").alias("submited_at"), text_or(corrected, "unknown").alias("corrected_at"),
        text_or("teacher_id", "unknown").alias("teacher_id"),
    )


def answers_rows_from(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """answers edge rows from current responses and current answers (both already one row per id)."""
    joined = responses.join(answers.select(F.col("id").alias("_answer_id"), "writing"),
                            responses["answer_id"] == F.col("_answer_id"), "inner")
    return answers_rows(joined)


def answers_rows(export: DataFrame) -> DataFrame:
    return export.select(
        as_text("id").alias("id"), as_text("user_id").alias("user_id"), as_text("question_id").alias("question_id"),
        F.coalesce(F.col("writing"), F.lit("")).alias("writing"), text_or("score", "0").alias("score"),
    )


def has_tag_rows(export: DataFrame) -> DataFrame:
    return export.select(
        F.col("taggable_type"), as_text("taggable_id").alias("taggable_id"), as_text("tag_id").alias("tag_id")
    )


# --- loads: one per element kind ---------------------------------------------------------------


def load_users(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_nodes(graph, "User", user_rows(src.snapshot("users")), USER_PROPS)


def load_schools(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_nodes(graph, "School", school_rows(src.snapshot("schools")), SCHOOL_PROPS)


def load_study_at(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_edges(graph, "study_at", study_at_rows(src.snapshot("school_users")),
                       Lookup("user_id", "User"), Lookup("school_id", "School"), STUDY_AT_PROPS)


def load_papers(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_nodes(graph, "Paper", paper_rows(src.snapshot("papers")), PAPER_PROPS)


def exam_question_rows(graph: Graph, src: Sources | ExportedFiles) -> DataFrame:
    """Scored questions whose Paper node exists (the rows both Question nodes and compose edges come from)."""
    rows = question_rows(src.snapshot("questions"))
    papers = graph.node_table("Paper")
    if papers is None:
        return rows.limit(0)
    return rows.join(papers.select(F.col("id").alias("paper_id")).distinct(), "paper_id", "left_semi")


def load_question_nodes(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_nodes(graph, "Question", exam_question_rows(graph, src), QUESTION_PROPS)


def load_compose(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    """compose edges from each exam Question node, computed from its own row, to its Paper."""
    return merge_edges(graph, "compose", exam_question_rows(graph, src),
                       Direct("Question", QUESTION_PROPS, "id"), Lookup("paper_id", "Paper"))


def load_questions(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    """Question nodes for scored questions whose Paper node exists, each linked to it by compose."""
    return load_compose(load_question_nodes(graph, src), src)


def load_tags(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_nodes(graph, "Tag", tag_rows(src.snapshot("tags")), TAG_PROPS)


def merge_takes(graph: Graph, attempts: DataFrame) -> Graph:
    """takes edges between the User and Paper nodes of ``attempts``, as ``takes_rows`` gives them."""
    return merge_edges(graph, "takes", attempts,
                       Lookup("user_id", "User"), Lookup("paper_id", "Paper"), TAKES_PROPS, undirected=True)


def load_takes(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_takes(graph, takes_rows(src.attempts()))


def load_answers(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    return merge_edges(graph, "answers", answers_rows(src.responses()),
                       Lookup("user_id", "User"), Lookup("question_id", "Question", require=EXAM_ONLY),
                       ANSWERS_PROPS)


def load_has_tag(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    rows = has_tag_rows(src.tag_links())
    return merge_edges(graph, "has_tag", rows,
                       Lookup("taggable_id", label_col="taggable_type", labels=TAGGABLE_LABELS, require=EXAM_ONLY),
                       Lookup("tag_id", "Tag"))


LOAD_ORDER = (load_users, load_schools, load_study_at, load_papers, load_questions,
              load_tags, load_takes, load_answers, load_has_tag)
# Nodes never depend on edges, and edge loads only look nodes up, so a build can merge
# and store every node table first and then load the edges against the stored nodes.
NODE_LOADS = (load_users, load_schools, load_papers, load_question_nodes, load_tags)
EDGE_LOADS = (load_study_at, load_compose, load_takes, load_answers, load_has_tag)


def load_all(graph: Graph, src: Sources | ExportedFiles) -> Graph:
    """Merge every table into ``graph`` in dependency order (nodes before the edges that need them)."""
    for load in LOAD_ORDER:
        graph = load(graph, src)
    return graph


# --- element views --------------------------------------------------------------------------------


def node_props(graph: Graph, label: str, props) -> DataFrame:
    return graph.nodes[label].select(*props)


def edge_view(graph: Graph, etype: str, src_name: str | None, dst_name: str | None, props) -> DataFrame:
    edges = graph.edges[etype]
    cols = []
    if src_name:
        cols.append(F.col("src_key").alias(src_name))
    if dst_name:
        cols.append(F.col("dst_key").alias(dst_name))
    return edges.select(*cols, *props)
