"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

A document is the set of its distinct word shingles.  Two documents are linked when the Jaccard similarity of their
sets reaches a threshold; a group is what links connect.

1. Documents with equal sets fall into one class, of which only the smallest id goes on.
2. MinHash values, in bands, put similar sets into common buckets.  Each bucket links its members to one of them,
   so a bucket of n members costs n comparisons, not n^2.
3. Links made so far give groups.  Where a bucket still holds several groups, their members are compared with each
   other, block by block inside the tasks; one link is enough to join two groups, so few pairs leave a task.

In 2 and 3 an *odd sketch* decides which sets are worth comparing: each MinHash value flips one bit of a small bitmap,
so the number of bits in which two bitmaps differ tells how many values differ, most precisely for similar sets.  What
passes is confirmed on the sets themselves.  At a similarity of 0.8, two sets share no bucket with a chance of 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import MULTIPLIER, mix, texts, window_hashes, word_hashes, written
from strata.operators.components import connected_components
from strata.sources.tables import read_table

BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
BLOCK = 1024  # most members of a bucket in one part, on average; two parts are compared at a time
BLOCK_BYTES = 32 << 20  # the same for the size of their sets
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = "doc_id long, n_shingles long, digest string, sketch array<long>, buckets array<long>"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle, a blank one has none."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(width, max(len(words), 1))))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` random orders."""
    smallest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(smallest, (_SEEDS[:, None] * shingles[None, start:start + 1024]).min(axis=1), out=smallest)
    return smallest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap, as 64-bit integers, in which each (order, smallest value) pair has flipped one bit."""
    places = mix(samples + np.arange(SAMPLES, dtype=np.uint64) * MULTIPLIER) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def most_differing_bits(threshold: float) -> int:
    """Bits in which the sketches of two sets at ``threshold`` differ at most, but for a chance below one in 10^6."""
    differing = SAMPLES * (1 - threshold) + 5 * np.sqrt(SAMPLES * threshold * (1 - threshold))
    share = (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing)) / 2
    return int(np.ceil(SKETCH_BITS * share + 2 * np.sqrt(SKETCH_BITS * share * (1 - share))))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                shingles = shingle_set(text, width)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                samples = min_hashes(shingles)
                bands = [xxhash.xxh64_intdigest(samples[i * ROWS:(i + 1) * ROWS].tobytes(), seed=i) - 2**63
                         for i in range(BANDS)]
                rows.append((doc_id, len(shingles), xxhash.xxh128_hexdigest(shingles.tobytes()),
                             odd_sketch(samples), bands))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ("doc_id", "n_shingles", "digest", "sketch", "buckets")
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    return run


def _sets(width: int):
    @F.pandas_udf("binary")
    def shingles(column: pd.Series) -> pd.Series:
        return column.map(lambda text: shingle_set(text or b"", width).tobytes())
    return shingles


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches ``percent``, in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(percent: int):
    @F.pandas_udf("boolean")
    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b, strict=True)], dtype=bool)
    return confirm


def _differing(a: Column, b: Column) -> Column:
    """Number of differing bits of two sketches given as arrays of longs."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("int")), F.lit(0),
                       lambda total, n: total + n)


def _compared(doc_ids: np.ndarray, labels: np.ndarray, sketches: np.ndarray, buckets: np.ndarray, bucket: int,
              bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Members of one bucket with those later ones that they have to be compared with: of another group, with a
    similar sketch, and with no earlier bucket in common (where the two are compared instead)."""
    for i in range(len(doc_ids) - 1):
        apart = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(axis=1)
        near = i + 1 + np.flatnonzero((apart <= bits) & (labels[i + 1:] != labels[i]))
        if len(near):
            first = (buckets[near] == buckets[i]).argmax(axis=1)
            near = near[buckets[i][first] == bucket]
        if len(near):
            yield i, near


def _members(batch: pa.RecordBatch) -> Iterator[tuple[int, list[pa.Array], tuple[np.ndarray, ...]]]:
    """Of each row: the bucket, its members' columns, and their ids, labels, sketches and buckets as arrays of numbers."""
    for bucket, members in zip(batch.column(0), batch.column(1), strict=True):
        columns = members.values.flatten()
        doc_ids, labels = (c.to_numpy() for c in columns[:2])
        sketches, buckets = (c.flatten().to_numpy().reshape(len(doc_ids), -1) for c in columns[2:4])
        yield bucket.as_py(), columns, (doc_ids, labels.copy(), sketches, buckets)


def _candidates(bits: int):
    """The members of each bucket that have to be compared with another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for bucket, _, numbers in _members(batch):
                chosen = np.zeros(len(numbers[0]), bool)
                for i, near in _compared(*numbers, bucket, bits):
                    chosen[i] = chosen[near] = True
                found += [(bucket, int(d)) for d in numbers[0][chosen]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                             ["bucket", "doc_id"])
    return run


def _links(bits: int, percent: int):
    """Links between the groups in each bucket, confirmed on the sets; groups that are linked already are passed over."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for bucket, columns, numbers in _members(batch):
                doc_ids, labels = numbers[:2]
                sets = [np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in columns[4]]
                for i, near in _compared(*numbers, bucket, bits):
                    for j in near:
                        if labels[i] != labels[j] and _similar(sets[i], sets[j], percent):
                            found.append((int(doc_ids[i]), int(doc_ids[j])))
                            labels[labels == labels[j]] = labels[i]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["u", "v"])
    return run


def _blocks(members: DataFrame, columns: list[str]) -> DataFrame:
    """The members of each bucket as lists, every two of them together in one at least.

    A bucket is dealt into parts of about ``BLOCK`` members, or fewer if their sets of shingles, where they have them, would take
    more than ``BLOCK_BYTES``.  Each pair of parts makes a list.
    """
    size = F.sum(F.length("shingles")) if "shingles" in columns else F.lit(0)
    n_parts = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(size / BLOCK_BYTES))
    parts = members.groupBy("bucket").agg(n_parts.cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = members.join(parts, "bucket").withColumn("part", part)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct(*columns)).alias("members")).select("bucket", "members")


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    """``df(doc_id, x)`` as ``(prefix, prefix_x)``."""
    return df.toDF(prefix, f"{prefix}_{df.columns[1]}")


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("vertex").alias("doc_id"), F.col("component").alias("label"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document of ``docs(doc_id, text)``.

    Args:
        docs: one row per document; other columns are ignored.
        width: words in a shingle.
        percent: Jaccard similarity, in percent, from which two documents are linked.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest ``doc_id`` that links reach, the
    document itself included) and ``kept`` (whether that is the document itself).  A null or blank text has no shingles
    and is linked with nothing.  Rows without a ``doc_id`` are left out.  Repeated rows of one ``doc_id`` each give a row.
    An empty table gives no rows.
    """
    bits = most_differing_bits(percent / 100)
    texts_of = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = written(texts_of.mapInArrow(_signatures(width), _SIGNATURE), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classes = written(classes, "classes")
    first = signed.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    first = first.select("doc_id", "sketch", "buckets").dropDuplicates(["doc_id"])

    # The buckets that several classes share.
    members = first.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    members = written(members.join(shared.where("centre < last").drop("last"), "bucket"), "buckets")
    involved = written(members.select("doc_id").distinct().join(first, "doc_id"), "involved")
    sets = texts_of.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = written(sets.select("doc_id", _sets(width)("text").alias("shingles")), "shingles")

    # Each member against one of its bucket.
    sketches = involved.select("doc_id", "sketch")
    pairs = members.where("doc_id != centre").select("doc_id", "centre").distinct()
    pairs = pairs.join(sketches, "doc_id").join(_renamed(sketches, "centre"), "centre")
    pairs = pairs.where(_differing(F.col("sketch"), F.col("centre_sketch")) <= bits).select("doc_id", "centre")
    compared = pairs.join(sets, "doc_id").join(_renamed(sets, "centre"), "centre")
    links = compared.where(_confirmed(percent)("shingles", "centre_shingles"))
    links = written(links.select(F.col("doc_id").alias("u"), F.col("centre").alias("v")), "links")
    labels = involved.select("doc_id").join(_groups(links), "doc_id", "left").select(
        "doc_id", F.coalesce("label", "doc_id").alias("label"))
    labels = written(labels, "labels")

    # Members of different groups that still share a bucket.
    placed = members.select("doc_id", "bucket").join(labels, "doc_id")
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    placed = placed.join(mixed.where("least < most").select("bucket"), "bucket").join(involved, "doc_id")
    columns = ["doc_id", "label", "sketch", "buckets"]
    chosen = _blocks(placed, columns).mapInArrow(_candidates(bits), "bucket long, doc_id long").distinct()
    chosen = written(chosen, "candidates").join(labels, "doc_id").join(involved, "doc_id").join(sets, "doc_id")
    more = written(_blocks(chosen, [*columns, "shingles"]).mapInArrow(_links(bits, percent), "u long, v long"), "cross-links")

    # Two groups are joined through their labels.
    of = labels.withColumnRenamed("doc_id", "u")
    merged = more.join(of, "u").select(F.col("label").alias("a"), "v").join(
        labels.withColumnRenamed("doc_id", "v"), "v").select(F.col("a").alias("u"), F.col("label").alias("v"))
    final = labels.join(_groups(merged).select(F.col("doc_id").alias("label"), F.col("label").alias("joined")),
                        "label", "left").select(F.col("doc_id").alias("first_id"),
                                                F.coalesce("joined", "label").alias("component"))
    ids = signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").join(final, "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return ids.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, root, "documents"), width=4, percent=80)
