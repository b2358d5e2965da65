"""Helpers shared by the corpus operators: words, hashes of words and of word windows, and written tables."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_dir

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it permutes the 64-bit integers


def fold_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def packed(df: DataFrame) -> Column:
    """All columns of a row as one, ``row``, so that added columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def unpacked(columns: list[str]) -> list[Column]:
    return [F.col(f"row.`{c}`") for c in columns]


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text in an Arrow column; null gives an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers, one to one, so that their order looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes (none if there are fewer words)."""
    if len(hashes) < width:
        return hashes[:0]
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        out *= MULTIPLIER
        out += hashes[i:i + len(out)]
    return mix(out)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, which cuts its lineage.

    The files stay as long as results may read them; the folder named by ``spark.checkpoint.dir`` is scratch
    storage that its owner clears.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
