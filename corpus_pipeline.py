"""A corpus pipeline: raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it kept and ``root`` holds the tables, and
returns a DataFrame.  Stages are written between each other, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import without_benchmark
from strata.llm.language_id import language_classifier, language_samples
from strata.llm.line_dedup import remove_repeated_lines
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicates
from strata.llm.text import written
from strata.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents whose language is recognised, and states it in ``lang``."""
    classify = language_classifier(language_samples(docs))
    found = docs.select(*COLUMNS, classify("text").alias("found")).where("found.accepted")
    return found.withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes repeated lines out of the texts; a document of which nothing is left goes."""
    cleaned = remove_repeated_lines(docs.select(*COLUMNS)).where("n_removed < n_lines or n_removed = 0")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Of rows with equal ``doc_id`` and text one stays.  Rows with a null ``doc_id`` aren't compared and all stay.
    """
    kept = near_duplicates(docs).where("kept").groupBy("doc_id").agg(F.count("*").alias("n"))
    kept = written(kept, "kept-ids")
    once = docs.join(kept.where("n = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(*COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents without benchmark text."""
    return without_benchmark(docs.select(*COLUMNS), read_table(spark, root, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mixes the sources in equal shares, in random order."""
    return mix_sources(docs.select(*COLUMNS))


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", balance_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture made from the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
