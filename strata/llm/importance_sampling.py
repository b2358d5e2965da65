"""Importance resampling: draws the documents whose words resemble a target collection.

A pre-tokenizer that needs no training splits every text into words and their offsets.  Windows of one and two neighbouring
words fall into buckets by their CRC.  A bucket that is commoner in the target than in the documents has a positive gain, and
a document's weight is the mean gain of its windows.  With a Gumbel variate added to each weight, the highest scores are a
random draw without replacement in which a document's chance grows with its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from strata.llm.text import packed, texts, unpacked, written
from strata.operators.sequence import sequenced
from strata.sources.tables import read_table

BUCKETS = 10_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII but for digits and small letters
_SLICE = 1 << 16  # bytes of a text that are split at once
ADDED = ("n_words", "n_features", "weight")


@cache
def _splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(SEPARATORS), "removed")


def _slices(text: bytes) -> Iterator[bytes]:
    """``text`` in parts that end before a blank, a line feed or the like, so that no word is cut."""
    start = 0
    while len(text) - start > _SLICE:
        end = start + _SLICE
        while end < len(text) and text[end] > 32:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def text_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each word and each pair of neighbouring words."""
    found: list[int] = []
    n_words, before = 0, None
    for part in _slices(text.lower()):
        # Each byte is read as one character, so the offsets that the splitter returns are places in the bytes.
        for _, (start, end) in _splitter().pre_tokenize_str(part.decode("latin-1")):
            word = part[start:end]
            own = crc32(word)
            found.append(own)
            if before is not None:
                found.append(crc32(word, crc32(b" ", before)))
            before = own
            n_words += 1
    return n_words, (np.array(found, np.uint32) % np.uint32(buckets)).astype(np.uint16)


def bucketed(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``n_words`` and ``buckets`` (two bytes each) of ``text``; written once."""
    @F.pandas_udf("n_words long, buckets binary")
    def split(column: pd.Series) -> pd.DataFrame:
        rows = [text_buckets(text or b"", buckets) for text in column]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "buckets": [b.tobytes() for _, b in rows]})

    others = docs.drop("text")
    row = packed(others) if others.columns else F.lit(0).alias("row")
    found = docs.select(row, split(F.col("text").cast("binary")).alias("found"))
    return written(found.select("row", "found.n_words", "found.buckets"), "word-buckets")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many windows of all ``rows`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                counts += np.bincount(np.frombuffer(text, np.uint16), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in rows.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(((t + 1) * (all_source + n)) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel(seed: int, key: Column) -> Column:
    """A thousand times a standard Gumbel variate, rounded down, fixed by ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How much each text of ``docs`` resembles those of ``target``.

    Returns the columns of ``docs`` but ``text``, then ``n_words``, ``n_features`` (single words and pairs, repeats counted)
    and ``weight``, the mean gain of these, rounded down; existing columns of these names are replaced.  A text without words,
    or null, has weight 0.  At most 65,536 buckets.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be from 1 to 65536")
    rows = bucketed(docs.drop(*ADDED), buckets)
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(bucketed(target.select("text"), buckets), buckets))

    @F.pandas_udf("long")
    def mean_gain(column: pd.Series) -> pd.Series:
        found = (np.frombuffer(text, np.uint16) for text in column)
        return pd.Series([int(gains[b].sum()) // max(len(b), 1) for b in found], dtype="int64")

    columns = [c for c in docs.columns if c != "text" and c not in ADDED]
    n_features = (F.length("buckets") / 2).cast("long").alias("n_features")
    return rows.select(*unpacked(columns), "n_words", n_features, mean_gain("buckets").alias("weight"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents that have ``min_words`` words or more, favouring those that resemble ``target``.

    ``docs`` has ``doc_id``, ``text`` and any other columns.  Returns them without ``text``, the columns that
    ``importance_weights`` adds, ``score`` and ``rank``: 1 for the highest score, null if not drawn.  Equal scores rank by
    smaller ``doc_id``, null last.  Repeated rows each count, and share one score.
    """
    weights = importance_weights(docs.drop("score", "rank"), target)
    scored = weights.withColumn("score", F.col("weight") + gumbel(seed, F.col("doc_id")))
    rows = written(scored.select(packed(scored), (F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("below"),
                                 F.col("doc_id").alias("id")), "scores")
    drawn = rows.where("not short").count() * percent // 100
    with sequenced(rows, ["short", "below", "id"], "place") as numbered:
        ranked = written(numbered.select("row", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")), "ranks")
    return ranked.select(*unpacked(scored.columns), "rank")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of all documents, drawn by how much their words resemble the benchmark's."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    drawn = resample(docs, read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
