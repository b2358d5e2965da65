"""Language identification by compression.

Each language has a dictionary: a bounded sample of its labelled texts, given to Zstandard as raw content.  A text takes
the fewest bytes when it is compressed with the dictionary of its own language.  Case is ignored.  Long texts are compressed in blocks, so
that the dictionary counts in every part of them and not only at the start.  A text whose best two languages need almost
the same number of bytes is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

UNKNOWN = "und"
BLOCK_BYTES = 4096
_LETTER = regex.compile(r"\p{L}")


def language_samples(labelled: DataFrame, texts: int = 256, chars: int = 1000) -> dict[str, bytes]:
    """Sample text of every language in ``labelled(text, lang)``.

    The sample is bounded: about ``texts`` texts per language, chosen by hash, and of each a piece of at most ``chars``
    characters from a place that the hash chooses too.  Equal texts count once.  Null texts and languages are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Every task holds a dictionary per language, so there are few; their counts go along, and no text is shuffled.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return {}
    count = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.pmod("hash", F.lit(1 << 30)) < float(texts << 30) / count)
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    pieces = chosen.groupBy("lang", "hash").agg(F.first(F.lower(F.substr("text", start, F.lit(chars)))).alias("piece"))
    samples: dict[str, list[str]] = {}
    for row in pieces.orderBy("lang", "hash").collect():
        samples.setdefault(row["lang"], []).append(row["piece"])
    return {lang: "\n".join(pieces).encode() for lang, pieces in samples.items()}


def _compressors(samples: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    out = []
    for sample in samples.values():
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        out.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
    return out


def compressed_sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the whole text takes with each compressor, block by block."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return np.array([sum(len(c.compress(block)) for block in blocks) for c in compressors], float)


def language_classifier(samples: dict[str, bytes], min_margin: float = 0.002, level: int = 3) -> Callable:
    """A column function that maps a text to ``struct<lang, score, accepted>``.

    ``lang`` is the language whose dictionary gives the fewest bytes (of equal ones, the first by name), or ``und`` for a
    text that is null or has no letter, or if there is no sample.  ``score`` (0 to 1) weighs the bytes saved against
    the other languages.  ``accepted`` is false for ``und`` and where the second language takes less than
    ``min_margin`` more bytes than the first.
    """
    samples = dict(sorted(samples.items()))
    names = list(samples)
    made: list = []

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.extend(_compressors(samples, level))
        rows = []
        for text in texts:
            if not names or not text or not _LETTER.search(text):
                rows.append((UNKNOWN, 0.0, False))
                continue
            sizes = compressed_sizes(text.lower().encode(), made)
            best = int(sizes.argmin())
            weights = np.exp2((sizes[best] - sizes) / np.sqrt(sizes[best]))
            others = np.delete(sizes, best)
            margin = others.min() / sizes[best] - 1 if len(others) else 1.0
            rows.append((names[best], float(1 / weights.sum()), bool(margin >= min_margin)))
        return pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return classify


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents, by id, is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classify = language_classifier(language_samples(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), classify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
