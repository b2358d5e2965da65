"""A class-based bigram language model that scores documents.

Words are clustered into classes by the exchange method: each is moved, in turn, to the class that gives the training text
the highest probability, until that gains next to nothing.  A word's probability is then that of its class after the class before it,
times that of the word within its class, mixed with its plain frequency.

Exchange looks at all words at once, so it clusters what one machine can hold: the most frequent words, and all others by
family, the words with equal endings.  From there each other word is moved on its own: its neighbours' classes are counted over
all texts, and it gets the class under which they are most likely.  Only words that no text taught keep the class of their family.

Words grow with the corpus: the most frequent ones go to every task, and all others are joined to the documents.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import mix, texts, word_hashes, written
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

SINGLE_WORDS = 1000  # words that take part in the exchange on their own
FAMILIES = 400
CLASSES = 48
LISTED_WORDS = 1 << 18  # most frequent words, whose counts and classes every task holds
LEAST_GAIN = 1e-6  # mean log probability of a token that a sweep of the exchange must gain for another to follow
MIX = 0.8  # weight of the class model against plain frequency
_HELD_WORDS = 1_000_000  # distinct words that a task counts before it passes them on
_HELD_TOKENS = 2_000_000  # words in running text whose neighbours a task counts before it passes them on
_OPEN = 128  # marks the class of a word that is still to be joined
_BLANK = 32


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _families(words: list[bytes]) -> np.ndarray:
    """The family of every word, by its last two bytes."""
    line = np.frombuffer(b"  " + b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(line[2:] == _BLANK) + 2
    endings = line[ends - 1].astype(np.uint64) * np.uint64(256) + line[ends - 2]
    return (mix(endings + np.uint64(1)) % np.uint64(FAMILIES)).astype(np.int64)[:len(words)]


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, given by its hash, occurs in the texts of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            columns = _signed(word_hashes(list(counts))), np.fromiter(counts.values(), np.int64, len(counts))
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n"])

        for batch in batches:
            for text in texts(batch.column(0)):
                counts.update(text.lower().split())
                if len(counts) > _HELD_WORDS:
                    yield passed_on()
        if counts:
            yield passed_on()

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class WordList:
    """Finds words, given by their hashes, in a list."""

    def __init__(self, words: np.ndarray) -> None:
        self.order = np.argsort(words)
        self.words = words[self.order]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the list, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.order[at], -1)


class Vocabulary:
    """Numbers words: single words first, then families, then the end of a text."""

    end = SINGLE_WORDS + FAMILIES
    size = end + 1

    def __init__(self, single: np.ndarray) -> None:
        self.single = WordList(single)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number and the hash of each word."""
        hashes = _signed(word_hashes(words))
        single = self.single.places(hashes)
        return np.where(single >= 0, single, SINGLE_WORDS + _families(words)), hashes


def neighbour_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each vocabulary number follows another; a text begins after an end."""
    size = vocabulary.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                numbers = np.concatenate(([size - 1], vocabulary.look_up(text.lower().split())[0], [size - 1]))
                np.add.at(counts, numbers[:-1] * size + numbers[1:], 1)
        pairs = np.flatnonzero(counts)
        for start in range(0, len(pairs), 1 << 17):
            part = pairs[start:start + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["pair", "n"])

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "pair long, n long")
    table = found.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size, np.int64)
    out[table["pair"].to_numpy()] = table["n"].to_numpy()
    return out.reshape(size, size)


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(follows: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for every item, from how often items follow each other, by the exchange method.

    The last item, the end of a text, has the last class to itself.  Every move raises the log probability of the items' order,
    so no state comes twice.  Ends when a sweep over all items raises it by less than ``LEAST_GAIN`` for each item in the order.
    """
    n, free = len(follows), classes - 1
    follows = follows.astype(float)
    order = np.argsort(-follows.sum(axis=0), kind="stable")
    order = order[order != n - 1]
    of = np.full(n, free)
    of[order] = np.arange(n - 1) % free
    member = np.eye(classes)[of]
    after, before = follows @ member, follows.T @ member  # items by the class behind and before them
    pairs = member.T @ after
    rounding, wanted = 1e-6 + 1e-10 * follows.sum(), LEAST_GAIN * follows.sum()
    gained, sweeps = wanted + 1, 0
    while gained > wanted:
        gained, sweeps = 0.0, sweeps + 1
        for w in order:
            own, old = follows[w, w], of[w]
            behind, ahead = after[w].copy(), before[w].copy()
            behind[old] -= own
            ahead[old] -= own
            pairs[old] -= behind
            pairs[:, old] -= ahead
            pairs[old, old] -= own
            # What precedes or follows the item counts for the classes around it, whichever class it gets.
            rows, columns = pairs.sum(axis=1) + ahead, pairs.sum(axis=0) + behind
            here = np.diag(pairs)
            gain = (_plogp(pairs + behind) - _plogp(pairs)).sum(axis=1) + (_plogp(pairs.T + ahead) - _plogp(pairs.T)).sum(axis=1)
            gain += _plogp(here + behind + ahead + own) - _plogp(here + behind) - _plogp(here + ahead) + _plogp(here)
            gain -= _plogp(rows + behind.sum() + own) - _plogp(rows) + _plogp(columns + ahead.sum() + own) - _plogp(columns)
            new = int(gain[:free].argmax())
            if gain[new] <= gain[old] + rounding:
                new = old
            pairs[new] += behind
            pairs[:, new] += ahead
            pairs[new, new] += own
            if new != old:
                gained, of[w] = gained + gain[new] - gain[old], new
                after[:, old] -= follows[:, w]
                after[:, new] += follows[:, w]
                before[:, old] -= follows[w]
                before[:, new] += follows[w]
        log.info("Sweep %d over %d items gained %.3g", sweeps, n - 1, gained)
    return of


def _chances(pairs: np.ndarray) -> np.ndarray:
    """The probability of each class after each class, from how often they follow each other."""
    usual = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
    return (pairs + 5 * usual) / (pairs.sum(axis=1, keepdims=True) + 5)


def own_classes(docs: DataFrame, vocabulary: Vocabulary, of: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``(word, n, class)`` of every word in ``docs`` that isn't a single one: the class that makes its neighbours most likely.

    ``of`` has the class of each vocabulary number, by which neighbours count, and ``pairs`` how often classes follow each other.
    """
    sides = 2 * CLASSES  # classes before a word, then classes behind it
    chances = np.log(_chances(pairs))
    gains = np.concatenate((chances - np.log(pairs.sum(axis=0) + 1), chances.T))[:, :CLASSES - 1]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            hashes, before, behind = (np.concatenate(c) for c in zip(*parts, strict=True))
            words, number = np.unique(hashes, return_inverse=True)
            found, counts = np.unique(np.concatenate((number * sides + before, number * sides + CLASSES + behind)), return_counts=True)
            for start in range(0, len(found), 1 << 17):
                part = found[start:start + (1 << 17)]
                columns = words[part // sides], (part % sides).astype(np.int8), counts[start:start + (1 << 17)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "side", "n"])

        for batch in batches:
            for text in texts(batch.column(0)):
                numbers, hashes = vocabulary.look_up(text.lower().split())
                classes = np.concatenate(([CLASSES - 1], of[numbers], [CLASSES - 1]))
                others = numbers >= SINGLE_WORDS
                parts.append((hashes[others], classes[:-2][others], classes[2:][others]))
                held += len(parts[-1][0])
                if held > _HELD_TOKENS:
                    yield from passed_on()
                    parts, held = [], 0
        if held:
            yield from passed_on()

    def best(words: np.ndarray, side: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        first = np.concatenate(([True], words[1:] != words[:-1]))
        counts = np.bincount((np.cumsum(first) - 1) * sides + side, n, first.sum() * sides).reshape(-1, sides)
        columns = words[first], counts[:, :CLASSES].sum(axis=1).astype(np.int64), (counts @ gains).argmax(axis=1).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "class"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate((r, c.to_numpy())) for r, c in zip(rest, batch.columns, strict=True)]
            if len(rows[0]):
                last = np.searchsorted(rows[0], rows[0][-1])  # this word may go on in the next batch
                rest = [c[last:] for c in rows]
                if last:
                    yield best(*(c[:last] for c in rows))
        if len(rest[0]):
            yield best(*rest)

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(neighbours, "word long, side byte, n long")
    return counted.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, n long, class int")


def _class_pairs(classes: DataFrame) -> np.ndarray:
    """How often each class follows another in texts given as ``classes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                row = np.frombuffer(text, np.uint8).astype(np.int64)
                counts += np.bincount(row[:-1] * CLASSES + row[1:], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["pair", "n"])

    out = np.zeros(CLASSES * CLASSES)
    for row in classes.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[row["pair"]] = row["n"]
    return out.reshape(CLASSES, CLASSES)


def _settled(text: bytes, joined: np.ndarray | None) -> bytes:
    """Classes of a text with those of joined words, each given as its place among the open ones times ``CLASSES`` plus its class."""
    classes = np.frombuffer(text, np.uint8)
    places, classes = np.flatnonzero(classes >= _OPEN), classes % _OPEN
    if joined is not None:
        classes[places[joined // CLASSES]] = joined % CLASSES
    return classes.tobytes()


def class_model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every text of ``docs(doc_id, text)`` under a model of those where ``training`` holds.

    A text is its words in lower case and an end.  Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (from plain frequencies with 0.5 added to each count) and ``score`` (from the
    class model).  A null text is empty.  Repeated rows each give a row.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learnt = rows.where("training")
    n_texts = learnt.count()
    frequent = word_counts(learnt).orderBy(F.desc("n"), "word").limit(SINGLE_WORDS).toArrow()
    vocabulary = Vocabulary(frequent["word"].to_numpy())
    follows = neighbour_counts(learnt, vocabulary)
    of = exchange_clusters(follows)
    member = np.eye(CLASSES)[of]
    single = spark.createDataFrame([(w, n, int(c)) for w, n, c in zip(*frequent.to_pydict().values(), of[:SINGLE_WORDS])],
                                   "word long, n long, class int")
    words = written(own_classes(learnt, vocabulary, of, member.T @ follows @ member).unionByName(single), "word-classes")

    in_class = np.zeros((2, CLASSES))  # tokens and distinct words
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        in_class[:, row["class"]] = row["n"], row["words"]
    in_class[:, CLASSES - 1] = n_texts, n_texts > 0
    total, distinct = in_class.sum(axis=1)
    listed = words.orderBy(F.desc("n"), "word").limit(LISTED_WORDS).toArrow()
    word_list, counts, classes = WordList(listed["word"].to_numpy()), listed["n"].to_numpy(), listed["class"].to_numpy()
    least = int(counts[-1]) if len(counts) == LISTED_WORDS else 0
    end = float(np.log10(n_texts + 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n_rows = TaskContext.get().partitionId(), 0
        for batch in batches:
            out: list[tuple] = []
            for text in texts(batch.column(1)):
                numbers, hashes = vocabulary.look_up(text.lower().split())
                places = word_list.places(hashes)
                known, found = places >= 0, of[numbers] + _OPEN
                found[known] = classes[places[known]]
                found = np.concatenate(([CLASSES - 1], found, [CLASSES - 1])).astype(np.uint8)
                out.append(((task << 40) + n_rows, len(numbers) + 1, int(known.sum()) + (n_texts > 0),
                            float(np.log10(counts[places[known]] + 0.5).sum()) + end, found.tobytes(), hashes[~known]))
                n_rows += 1
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [()] * 6, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names)

    names = ["doc_id", "training", "row", "n_tokens", "n_listed", "counts", "classes", "others"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = written(rows.mapInArrow(run, f"doc_id {kind}, training boolean, row long, n_tokens long, n_listed long, "
                                           "counts double, classes binary, others array<long>"), "scanned")
    others = scanned.select("row", F.posexplode("others").alias("place", "word"))
    rare = words.where(F.col("n") <= least) if least else words.limit(0)
    seen = others.join(rare, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare"),
        F.collect_list(F.col("place").cast("long") * CLASSES + F.col("class")).alias("joined"))
    n_known = F.col("n_listed") + F.coalesce("n_rare", F.lit(0))
    frequencies = F.col("counts") + F.coalesce("rare", F.lit(0.0)) + (F.col("n_tokens") - n_known) * float(np.log10(0.5))
    if not n_texts:
        frequencies = F.col("n_tokens") * float(np.log10(0.5))

    @F.pandas_udf("binary")
    def settle(classes: pd.Series, joined: pd.Series) -> pd.Series:
        return pd.Series([_settled(*x) for x in zip(classes, joined, strict=True)], dtype=object)

    settled = written(scanned.join(seen, "row", "left").select(
        "doc_id", "training", "n_tokens", n_known.alias("n_known"), frequencies.alias("frequencies"),
        settle("classes", "joined").alias("classes")), "classes")

    chances = _chances(_class_pairs(settled.where("training").select("classes")))
    # Times (count + 0.5), this is a word's probability after a class.
    factors = np.log10(MIX * chances / (in_class[0] + 0.5 * (in_class[1] + 1)) + (1 - MIX) / (total + 0.5 * (distinct + 1)))

    @F.pandas_udf("double")
    def factor(column: pd.Series) -> pd.Series:
        rows = (np.frombuffer(text, np.uint8) for text in column)
        return pd.Series([factors[row[:-1], row[1:]].sum() for row in rows], dtype=float)

    base = F.col("frequencies") - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))
    return settled.select("doc_id", "training", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
                          base.alias("base_score"), (F.col("frequencies") + factor("classes")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Class-model scores of all documents; a fifth of them, by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = class_model_scores(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
