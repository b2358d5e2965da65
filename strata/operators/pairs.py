"""Pairs of entities that share at least ``t`` items, counted exactly block by block.

The number of shared items of all pairs is a matrix of entities by entities.  When most items are common, most pairs that meet at
all are part of the result, so a join that makes a row for every pair and shared item does far more work than there are results.
Instead, entities are dealt to blocks of bounded size, and every two blocks meet in one group, which counts its part of the matrix
in an array and returns only the pairs that share enough.  What is shuffled are lists of items, once for every block, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_root

ENTITIES_PER_BLOCK = 4096
ROWS_PER_BATCH = 128  # of the matrix, so that a batch has at most half a million pairs


def _holders(items: pa.Array, lists: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    """By item, the places within ``rows`` of the lists that hold it."""
    place = np.full(len(lists), -1)
    place[rows] = np.arange(len(rows))
    owner = np.repeat(place, lists)
    codes, owner = items[owner >= 0], owner[owner >= 0]
    order = np.argsort(codes, kind="stable")
    found, starts = np.unique(codes[order], return_index=True)
    return dict(zip(found.tolist(), np.split(owner[order], starts[1:]), strict=False))


def shared_item_pairs(membership: DataFrame, entity: str, item: str, min_shared: int) -> DataFrame:
    """``(a, b, shared)`` with ``a < b`` for entity pairs sharing at least ``min_shared`` distinct items."""
    shared_root(membership.sparkSession)  # checkpoints need a folder
    lists = (membership.select(F.col(entity).alias("e"), F.col(item).alias("i")).where("e is not null and i is not null")
             .groupBy("e").agg(F.collect_set("i").alias("items")).where(F.size("items") >= min_shared).checkpoint())
    blocks = 1 + lists.count() // ENTITIES_PER_BLOCK
    own, other = F.pmod(F.xxhash64("e"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (lists.select("e", "items", own.cast("int").alias("own"), other.alias("other"))
             .select("e", "items", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = (k.as_py() for k in key)
        table = pa.Table.from_batches(batches).combine_chunks()
        entities, own = table["e"].combine_chunks(), table["own"].to_numpy()
        found = table["items"].combine_chunks()
        codes, sizes = found.flatten().dictionary_encode().indices.to_numpy(), found.value_lengths().to_numpy()
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        at_left, at_right = _holders(codes, sizes, left), _holders(codes, sizes, right)
        shared = np.zeros((len(left), len(right)), np.int32)
        for code in at_left.keys() & at_right.keys():
            shared[np.ix_(at_left[code], at_right[code])] += 1
        for start in range(0, len(left), ROWS_PER_BATCH):
            part = shared[start:start + ROWS_PER_BATCH]
            enough = part >= min_shared
            a, b = np.nonzero(np.triu(enough, start + 1) if x == y else enough)
            yield pa.RecordBatch.from_arrays([entities.take(pa.array(left[a + start])), entities.take(pa.array(right[b])),
                                              pa.array(part[a, b].astype(np.int64))], ["one", "two", "shared"])

    kind = lists.schema["e"].dataType.simpleString()
    pairs = (dealt.repartition(blocks * (blocks + 1) // 2, "x", "y").groupBy("x", "y")
             .applyInArrow(count, f"one {kind}, two {kind}, shared bigint"))
    return pairs.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"), "shared")
