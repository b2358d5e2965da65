"""Upkeep of the stored graph: after a sync, only what the new rows touch is computed anew.

A row that arrives can change its own node or edge, retract it, and change every edge at a node that is replaced, as when a user
is renamed.  So the work goes by keys.  The nodes of ids with new rows are made again from these ids' versions alone; where that
gives another node, its key has changed.  Edges are touched if an id between their two ends has a new row, or if either
end has changed.  Touched edges are made again from the rows between these ends, and all others are carried over as they are.
Most types of edges tell which row they come from; for these, the ids of touched rows are enough.

The logs are searched by their key columns; whole rows are read for touched ids only.  After a large sync, the sets of touched keys are
too large to broadcast.  So a search shuffles no more than the id and the key that is looked up, and old and new elements are
compared by their digests.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import Graph, element_counts, identity_hash
from strata.plans import education as edu
from strata.plans.snapshots import with_answer_only
from strata.session import shared_root
from strata.sources.graph_store import GraphStore

NODE_LOADS: dict[str, tuple[str, Callable]] = {  # label: the log it comes from and its load; papers before questions
    "User": ("users", edu.load_users),
    "School": ("schools", edu.load_schools),
    "Paper": ("papers", edu.load_papers),
    "Tag": ("tags", edu.load_tags),
    "Question": ("questions", edu.load_question_nodes),
}


@dataclass(frozen=True)
class Link:
    """Where an edge type's rows come from, and the keys of its ends in them."""

    log: str
    load: Callable
    src_label: str | None  # in the column taggable_type, if none is given
    src: str
    dst_label: str
    dst: str
    row_id: str | None = None  # the column of an edge that holds the id of its row; else several rows may give the same edge

    def ends(self, log: DataFrame) -> DataFrame:
        """``id`` and the ends of every version of a row, named as in an edge table."""
        label = F.lit(self.src_label) if self.src_label else F.col("taggable_type")
        return log.select("id", label.alias("src_label"), F.col(self.src).cast("string").alias("src_key"),
                          F.lit(self.dst_label).alias("dst_label"), F.col(self.dst).cast("string").alias("dst_key"))


LINKS = {
    "study_at": Link("school_users", edu.load_study_at, "User", "user_id", "School", "school_id"),
    "compose": Link("questions", edu.load_compose, "Question", "id", "Paper", "paper_id", "src_key"),
    "takes": Link("users_papers", edu.load_takes, "User", "user_id", "Paper", "paper_id", "id"),
    "answers": Link("users_questions", edu.load_answers, "User", "user_id", "Question", "question_id", "id"),
    "has_tag": Link("taggings", edu.load_has_tag, None, "taggable_id", "Tag", "tag_id"),
}
PLACE = ["src_label", "src_key", "dst_key"]  # the ends that an edge of some type lies between


def rows_of_ids(log: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Rows whose ``column`` is among ``ids(id)``; null matches null."""
    wanted = ids.select(F.col("id").alias("_wanted"))
    return log.join(wanted, log[column].eqNullSafe(wanted["_wanted"]), "left_semi")


def _ids(*parts: DataFrame) -> DataFrame:
    """The distinct ids of some tables, kept as a table of their own."""
    return reduce(DataFrame.unionByName, [p.select("id") for p in parts]).distinct().checkpoint()


def flagged(rows: DataFrame, keys: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: whether the values of ``columns`` are a row of the distinct ``keys``."""
    named = keys.toDF(*[f"_{c}" for c in columns]).withColumn(flag, F.lit(True))
    same = reduce(Column.__and__, [rows[c] == named[f"_{c}"] for c in columns])
    return rows.join(named, same, "left").drop(*[f"_{c}" for c in columns]).fillna(False, [flag])


def _among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose values in the columns of ``keys`` are a row of it, or all others with ``left_anti``; null matches nothing."""
    return rows.join(keys, keys.columns, how).select(rows.columns)


def _rows_at(link: Link, log: DataFrame, places: DataFrame) -> list[DataFrame]:
    """The ids of rows with a version that starts, and of those with one that ends, at a node of ``places(label, key)``."""
    found = []
    for label, column in ((link.src_label, link.src), (link.dst_label, link.dst)):
        key = F.col("key").cast(log.schema[column].dataType).alias(column)
        named = places.where(F.col("label") == label).select(key) if label else places.select(F.col("label").alias("taggable_type"), key)
        found.append(_among(log.select(*dict.fromkeys(["id", *named.columns])), named))
    return found


def _joined(kept: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if kept is None else kept.unionByName(new, allowMissingColumns=True)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one of two tables of the same columns has, with their ``change``: ``added`` or ``removed``."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    found = both.groupBy(old.columns).agg(F.bool_and("_new").alias("_added"), F.bool_or("_new").alias("_stays"))
    return found.where("_added or not _stays").select(*old.columns, F.when(F.col("_added"), "added").otherwise("removed").alias("change"))


def refresh(store: GraphStore, src: edu.Sources, arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the stored graph up to date with ``src`` and write it as a new version.

    ``src`` has all rows of the logs, ``arrived`` those that came since the stored graph was last up to date, by log; a log
    without new rows may be left out.  Logs only grow.  Nodes and edges of the question bank stay as they are.

    Returns a row per node label and edge type: ``element``, ``kind``, the number of elements ``added`` and ``removed``, and
    their ``count`` after the refresh.
    """
    spark = store.spark
    shared_root(spark)  # checkpoints need a folder
    stored = store.read()
    arrived = {log: rows for log, rows in arrived.items()}
    nodes, changes, changed = dict(stored.nodes), [], []
    for label, (log, load) in NODE_LOADS.items():
        rows = getattr(src, log)
        new_ids = [arrived[log]] if log in arrived else []
        if label == "Question":  # a question counts only where its paper has a node
            papers = reduce(DataFrame.unionByName, [c.where("label = 'Paper'").select(F.col("key").alias("paper_id")) for c in changed],
                            spark.createDataFrame([], "paper_id string"))
            new_ids.append(_among(rows.select("id", F.col("paper_id").cast("string")), papers))
        if not new_ids:
            continue
        ids = _ids(*new_ids)
        part = replace(src, **{log: _among(rows, ids)})  # without an id there is no node
        new = load(Graph({k: v for k, v in nodes.items() if k == "Paper" and label == "Question"}), part).nodes[label].checkpoint()
        old, keys = stored.nodes.get(label), ids.select(F.col("id").cast("string"))
        kept, again = None, new.select("id", "vid").limit(0)
        if old is not None:
            exam = old.where("paper_id is not null") if label == "Question" else old  # other questions are the bank's
            again, kept = _among(exam.select("id", "vid"), keys), _among(exam, keys, "left_anti")
            if label == "Question":
                kept = kept.unionByName(old.where("paper_id is null"))
        both = _changes(again, new.select("id", "vid")).checkpoint()
        changes.append(both.select(F.lit(label).alias("element"), F.lit("node").alias("kind"), "change"))
        changed.append(both.select(F.lit(label).alias("label"), F.col("id").alias("key")).distinct())
        nodes[label] = _joined(kept, new)
    version = store.next_version()
    store.write_tables(version, Graph(nodes, {}), edges=False)
    graph = Graph(store.read(version).nodes, {})

    at = reduce(DataFrame.unionByName, changed, spark.createDataFrame([], "label string, key string")).checkpoint()
    edges = dict(stored.edges)
    for kind, link in LINKS.items():
        log = getattr(src, link.log)
        log = with_answer_only(log) if kind == "answers" else log
        ends = link.ends(log)
        new_ids = [arrived[link.log]] if link.log in arrived else []
        if kind == "answers" and "answers" in arrived:
            new_ids.append(_among(log.select("id", "answer_id"), arrived["answers"].select(F.col("id").alias("answer_id")).distinct()))
        ids = _ids(*new_ids, *_rows_at(link, log, at))
        if link.row_id:
            keys = ids.select(F.col("id").cast("string").alias(link.row_id))
            rows = _among(log, ids)  # without an id there is no such edge
        else:
            keys = rows_of_ids(ends, ids).select(PLACE).distinct().checkpoint()
            rows = rows_of_ids(log, _ids(_among(ends, keys)))
        part = replace(src, **{link.log: rows})
        if kind == "answers":
            part = replace(part, answers=_among(src.answers, rows.select(F.col("answer_id").alias("id")).distinct()))
        new = link.load(graph, part).edges[kind]
        new = (new if link.row_id else _among(new, keys)).checkpoint()
        digest = F.unhex(identity_hash(kind, new.columns)).alias("digest")
        kept, again = None, new.select(digest).limit(0)
        if kind in edges:
            again = _among(edges[kind].select(*keys.columns, digest), keys).select("digest")
            kept = _among(edges[kind], keys, "left_anti")
        changes.append(_changes(again, new.select(digest)).select(F.lit(kind).alias("element"), F.lit("edge").alias("kind"), "change"))
        edges[kind] = _joined(kept, new)
    store.write_tables(version, Graph({}, edges), nodes=False)
    counted = reduce(DataFrame.unionByName, changes, spark.createDataFrame([], "element string, kind string, change string"))
    counted = counted.groupBy("element", "kind").agg(F.count_if(F.col("change") == "added").alias("added"),
                                                     F.count_if(F.col("change") == "removed").alias("removed")).checkpoint()
    store.publish(version)
    after = element_counts(store.read(version))
    found = after.join(counted, ["element", "kind"], "full").fillna(0, ["added", "removed", "count"])
    return found.where("count > 0 or removed > 0").select("element", "kind", "added", "removed", "count")
