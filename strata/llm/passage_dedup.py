"""Removal of long passages that repeat anywhere in a corpus, by compacting a De Bruijn graph of words.

Every run of ``width`` consecutive words is an edge of the graph, and a passage that repeats is a path walked more than once.
Edges are not handled one by one.  Each has a landmark: of the shorter runs inside it, the one with the smallest hash.
Neighbouring edges mostly share their landmark, so a text falls into short paths, and equal passages fall into equal paths
but for their ends.  Spark gathers the paths of each landmark:

* A path that occurs again is a repeat in full, wherever it isn't first.
* Where different paths share a landmark, they branch.  Only these are taken apart into edges, once per distinct path, and
  their edges compared.

Places of repeats are then brought back to the documents.  Places count by ``doc_id`` and by word within a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import MULTIPLIER, mix, texts, window_hashes, word_hashes, written
from strata.sources.tables import read_table

LANDMARK = 8  # words
_HELD_PATHS = 2_000_000  # paths that a task looks through for repeats of its own
_BUSY, _MOST_BUSY = 1000, 10_000
PLAIN, CROWDED, REPEATED = 0, 1, 2
_PATHS = "key long, path long, doc_id long, start int, edges byte, state byte"


def compact(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Landmark, hash, first edge and number of edges of every path in a text given by its word hashes."""
    edges = window_hashes(hashes, width)
    if not len(edges):
        return edges, edges, np.empty(0, np.int64), np.empty(0, np.int64)
    short = min(LANDMARK, width)
    marks = window_hashes(hashes, short)
    inside = np.lib.stride_tricks.sliding_window_view(marks, width - short + 1)
    at = np.arange(len(edges)) + inside.argmin(axis=1)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, len(edges)))
    # Equal landmarks at equal offsets, and equal edges at both ends, which together cover the path.
    paths = mix(edges[first] * MULTIPLIER + edges[first + count - 1] + count.astype(np.uint64))
    return marks[at[first]], paths, first, count


def _path_tables(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The paths of all texts of a task, in bounded tables: landmark, path, doc_id, start, edges, and whether the path
    occurs at an earlier place in the same table."""
    def table(parts: list[tuple]) -> tuple[np.ndarray, ...]:
        landmark, path, doc_id, start, edges = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((start, doc_id, path))
        new = np.concatenate(([True], path[order[1:]] != path[order[:-1]]))
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeated = np.zeros(len(path), bool)
        repeated[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
        return landmark, path, doc_id, start, edges, repeated

    parts, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
            landmark, path, start, edges = compact(word_hashes(text.split()), width)
            if len(path):
                parts.append((landmark, path, np.full(len(path), doc_id, np.int64), start, edges))
                held += len(path)
        if held > _HELD_PATHS:
            yield table(parts)
            parts, held = [], 0
    if parts:
        yield table(parts)


def _busy_landmarks(rows: DataFrame, width: int) -> np.ndarray:
    """Landmarks at which so many different paths meet that one task shouldn't gather them.

    Such a landmark lies near the end of a passage that many documents share.  The list only decides where work is done.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for landmark, _, _, _, _, repeated in _path_tables(batches, width):
            found, counts = np.unique(landmark[~repeated], return_counts=True)
            many = counts >= 16
            yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(counts[many])], ["landmark", "n"])

    counts = rows.mapInArrow(run, "landmark long, n long").groupBy("landmark").agg(F.sum("n").alias("n"))
    busiest = counts.where(F.col("n") >= _BUSY).orderBy(F.desc("n")).limit(_MOST_BUSY).select("landmark").toArrow()
    return np.sort(busiest["landmark"].to_numpy().view(np.uint64))


def _paths(width: int, busy: np.ndarray):
    """Every path with the key under which it is gathered.

    Repeats within a task are settled and go anywhere.  Paths at busy landmarks are known to branch and are gathered with
    their equals only.  All others are gathered by landmark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for landmark, path, doc_id, start, edges, repeated in _path_tables(batches, width):
            crowded = np.isin(landmark, busy) & ~repeated
            anywhere = mix(doc_id.view(np.uint64) + start.astype(np.uint64) * MULTIPLIER)
            key = np.where(repeated, anywhere, np.where(crowded, path, landmark))
            state = np.where(repeated, REPEATED, np.where(crowded, CROWDED, PLAIN)).astype(np.int8)
            columns = key.view(np.int64), path.view(np.int64), doc_id, start.astype(np.int32), edges.astype(np.int8), state
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "path", "doc_id", "start", "edges", "state"])
    return run


def _edges(width: int):
    """The single edges of given paths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [], [], []
            for doc_id, text, paths in zip(batch.column(0).to_pylist(), texts(batch.column(1)), batch.column(2).to_pylist(),
                                           strict=True):
                edges = window_hashes(word_hashes(text.split()), width)
                starts = np.concatenate([np.arange(p["start"], p["start"] + p["edges"]) for p in paths])
                out[0].append(edges[starts].view(np.int64))
                out[1].append(np.full(len(starts), doc_id, np.int64))
                out[2].append(starts)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["edge", "doc_id", "start"])
    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            if spans:
                ends = np.zeros(len(words) + 1, np.int64)
                np.add.at(ends, [s["start"] for s in spans], 1)
                np.add.at(ends, [s["start"] + s["words"] for s in spans], -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
            else:
                left = words
            kept.append(b" ".join(left))
            counts.append((len(words), len(words) - len(left)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
            ["doc_id", "kept", "n_words", "n_removed"])


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """``(doc_id, start, words)``: spans of words covered by runs of ``width`` words that also occur earlier."""
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    key = Window.partitionBy("key", "state")
    place = F.struct("doc_id", "start")
    # Repeated rows have equal places, of which none is earlier.
    earlier = F.first(place).over(Window.partitionBy("key", "state", "path").orderBy("doc_id", "start")) < place
    gathered = rows.mapInArrow(_paths(width, _busy_landmarks(rows, width)), _PATHS).withColumns({
        "again": (F.col("state") == REPEATED) | earlier,
        "branches": (F.col("state") == CROWDED) | (F.min("path").over(key) != F.max("path").over(key))})
    found = written(gathered.where("again or branches").select("doc_id", "start", "edges", "again"), "paths")
    branching = found.where("not again").groupBy("doc_id").agg(F.collect_set(F.struct("start", F.col("edges").cast("int").alias("edges"))).alias("paths"))
    edges = written(rows.join(branching, "doc_id").mapInArrow(_edges(width), "edge long, doc_id long, start long"), "edges")
    first = edges.groupBy("edge").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = edges.join(first.drop("last"), "edge").where(place > F.col("first"))
    return found.where("again").select("doc_id", "start", (F.col("edges").cast("int") + width - 1).alias("words")).unionByName(
        later.select("doc_id", F.col("start").cast("int").alias("start"), F.lit(width).alias("words")))


def without_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """The words of each document that remain when repeated passages are removed.

    A word goes if it lies in a run of ``width`` words that also starts earlier: in a document with a smaller ``doc_id``, or
    further up in the same one.  Runs are judged on the texts as given.

    Returns ``doc_id``, ``kept`` (the remaining words, joined by single blanks), ``n_words`` and ``n_removed``.  A null text has
    no words.  Rows with a null ``doc_id`` lose nothing and aren't compared; repeated rows each lose the same words.
    """
    spans = repeated_spans(docs, width).groupBy("doc_id").agg(F.collect_set(F.struct("start", "words")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    kept = rows.join(spans, "doc_id", "left").mapInArrow(_kept, "doc_id long, kept binary, n_words long, n_removed long")
    return kept.withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """A digest of every document's text after passages of 20 words or more that occur earlier are removed."""
    kept = without_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
