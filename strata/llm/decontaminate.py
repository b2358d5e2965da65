"""Finding and removing benchmark text in training documents.

Benchmark items are cut into windows of consecutive normalised words.  Every task gets the windows as a hash set, hashes each
run of words of its documents, and compares the words of those found.  Documents are not shuffled for this.  A benchmark too
large to broadcast at once is searched for in parts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import fold_case, packed, unpacked
from strata.sources.tables import read_table

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"  # ASCII but for digits and small letters
BROADCAST_BYTES = 64 << 20  # windows that a task holds at once


def normal_words(text: Column) -> Column:
    """The words of a text in lower case, without ASCII punctuation."""
    return F.array_remove(F.split(fold_case(text), f"[{SEPARATORS}]+"), "")


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``(key, window, items)``: the hash of each distinct window, its words and the items that hold it."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words"))
    words = words.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
    windows = windows.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return windows.select(F.xxhash64("window").alias("key"), "window", "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(doc_id, text_hash, start, length, items)``: every place of a document where a benchmark window occurs.

    ``start`` counts words from 0.  An item of fewer than ``width`` words, but not none, is one window.  ``docs`` is read once
    for every ``broadcast_bytes`` of windows.
    """
    windows = benchmark_windows(benchmark, width)
    held = F.octet_length(F.array_join("window", " ")) + F.octet_length(F.array_join("items", " ")) + 16 * (
        F.size("window") + F.size("items")) + 64
    stated = windows.agg(F.collect_set(F.size("window")).alias("lengths"), F.sum(held).alias("bytes")).first()
    parts = max(1, math.ceil((stated["bytes"] or 0) / broadcast_bytes))

    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    runs = words.select("*", F.posexplode("words").alias("start", "word")).select(
        "*", F.explode(F.array(*map(F.lit, sorted(stated["lengths"]))).cast("array<int>")).alias("length"))
    runs = runs.where(F.col("start") + F.col("length") <= F.size("words"))
    key = F.xxhash64(F.slice("words", F.col("start") + 1, F.col("length")))
    same = F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window")
    found = [runs.join(F.broadcast(windows.where(F.pmod("key", F.lit(parts)) == part)), (key == F.col("key")) & same)
             for part in range(parts)]
    return reduce(DataFrame.unionByName, found).select("doc_id", "text_hash", "start", "length", "items")


def _covered(spans: Column) -> Column:
    """The places of words, from 0, that lie in any of the spans."""
    return F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_words``, ``hit`` (places of words inside a benchmark window, from
    0, or null) and ``items`` (ids of the benchmark items found, as sorted strings, or null).

    A null text has no words.  Repeated rows of a document each give the same row.
    """
    hits = benchmark_hits(docs, benchmark, width).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
    hits = hits.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"),
                       _covered(F.col("spans")).alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.size(F.coalesce(normal_words(F.col("text")), F.array().cast("array<string>"))).alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return rows.join(hits, same, "left").select("doc_id", "text_hash", "n_words", "hit", "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, spans: bool = False) -> DataFrame:
    """``docs`` without benchmark text; all columns are passed through.

    Documents in which a benchmark window occurs go; with ``spans``, they stay and lose only the words inside such
    windows, each with the punctuation and blanks after it.
    """
    hits = benchmark_hits(docs, benchmark, width).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("found")).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "found")
    rows = docs.select(packed(docs))
    same = F.col("row.doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("row.text") == F.col("hit_hash"))
    if not spans:
        return rows.join(hits, same, "left_anti").select(*unpacked(docs.columns))
    letters = SEPARATORS.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")  # as it stands, capitals are letters too
    pieces = F.regexp_extract_all("row.text", F.lit(f"[^{letters}]+[{letters}]*"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), _covered(F.col("found")))
    left = F.concat(F.regexp_extract("row.text", f"^[{letters}]*", 0),
                    F.array_join(F.transform(kept, lambda i: F.get(F.col("pieces"), i)), ""))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(left).alias("text")
    return rows.join(hits, same, "left").withColumn("pieces", pieces).select(
        *[text if c == "text" else column for c, column in zip(docs.columns, unpacked(docs.columns), strict=True)])


def documents_with_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark text and which benchmark items it holds."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.when(F.col("hit").isNull(), 0).otherwise(F.size("hit")).cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
