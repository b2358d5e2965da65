"""Removal of repeated lines, found as overlapping windows of three lines.

A single line repeats by chance; three in a row that occur elsewhere are copied text.  Every window of three consecutive
lines is hashed, the first place of each hash over all documents is kept, and the lines covered by any later place go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import packed, unpacked
from strata.sources.tables import read_table

WINDOW = 3


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, start)`` of each window of lines that occurs earlier: in a smaller ``doc_id`` or further up.

    Windows of blank lines only don't count.  Rows that agree in ``doc_id`` and text are one document.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    lines = lines.where(F.size("lines") >= window)
    starts = F.sequence(F.lit(0), F.size("lines") - window)
    hashes = F.transform(starts, lambda i: F.when(
        F.trim(F.array_join(F.slice("lines", i + 1, window), "")) != "", F.xxhash64(F.slice("lines", i + 1, window))))
    places = lines.select("doc_id", "text_hash", F.posexplode(hashes).alias("start", "hash")).where("hash is not null")
    first = places.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                       F.max(F.struct("doc_id", "start")).alias("last"))
    later = places.join(first.where("first != last").drop("last"), "hash").where(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", "text_hash", "start")


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the lines of every repeated window taken out of ``text``, and two columns about it.

    ``n_lines`` counts the lines of the text as it was, ``n_removed`` those taken out.  A text with fewer than ``window``
    lines stays as it is; null stays null, with no lines.  Other columns are passed through; an existing ``n_lines`` or
    ``n_removed`` is replaced.
    """
    covered = F.flatten(F.transform(F.collect_set("start"), lambda i: F.sequence(i, i + window - 1)))
    hits = repeated_windows(docs, window).groupBy("doc_id", "text_hash").agg(F.array_distinct(covered).alias("covered"))
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "covered")
    rows = docs.select(packed(docs), F.split("text", "\n").alias("lines"))
    same = F.col("row.doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("row.text") == F.col("hit_hash"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    kept = F.array_join(F.transform(places, lambda i: F.get(F.col("lines"), i)), "\n")
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return rows.join(hits, same, "left").select(
        *[text if c == "text" else column for c, column in zip(columns, unpacked(columns), strict=True)],
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the three-line passages that an earlier document, or an earlier place, has."""
    return remove_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed")
