"""Toxicity scores from a weighted finite-state grammar of clauses.

A word on its own says little; what counts is the clause around it.  Each clause is read by a chain of small transducers:

* the lexicon turns words into symbols: insult, threat, target (who is meant), negation, report (someone else's words), other;
* the negation transducer turns an insult or threat that a negation precedes into a denied one;
* the report transducer turns one that follows a verb of saying into a quoted one;
* the target transducer gives more weight to an insult or threat next to a target.

The weights of a text's clauses add up to its evidence.  Insults are learned from labels as word stems, so that inflected
forms match; a logistic curve turns evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import written
from strata.sources.tables import read_table

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
DENIED, QUOTED = "denied", "quoted"
# Word lists in English, German, French and Spanish.
THREATS = "kill murder strangle umbringen töten erwürgen tuer assassiner étrangler matar asesinar estrangular".split()
TARGETS = "you your yourself they he she him her du dich dir ihr euch tu toi te vous ils elle tú ti usted ustedes ellos".split()
NEGATIONS = "not never no isn't aren't nicht nie kein keine pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says wrote writes claimed called sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
STEM_LETTERS = (4, 5, 6)
_WORD, _CLAUSE = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?"), re.compile(r"[.,;:!?\n|]")


@dataclass
class Transducer:
    """Reads symbols with weights and writes symbols with weights.

    ``moves`` maps (state, symbol) to (next state, symbol written, factor of the weight).  Where there is no move, the symbol
    is written as it is and the machine falls back by one state.
    """

    moves: dict[tuple[int, str], tuple[int, str, float]] = field(default_factory=dict)

    def __call__(self, symbols: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
        state = 0
        for symbol, weight in symbols:
            state, symbol, factor = self.moves.get((state, symbol), (max(state - 1, 0), symbol, 1.0))
            yield symbol, weight * factor


def after(trigger: str, written: str | None, factor: float, reach: int) -> Transducer:
    """Rewrites an insult or threat that stands within ``reach`` words behind ``trigger``."""
    moves = {(state, trigger): (reach, trigger, 1.0) for state in range(reach + 1)}
    for state in range(1, reach + 1):
        moves |= {(state, s): (state - 1, written or s, factor) for s in (INSULT, THREAT)}
    return Transducer(moves)


GRAMMAR = (after(NEGATION, DENIED, 0.5, 2), after(REPORT, QUOTED, 0.6, 6), after(TARGET, None, 1.5, 3))


def _stems(word: str) -> list[str]:
    """A word whole (marked by a blank) and its first letters."""
    return [word + " ", *(word[:n] for n in STEM_LETTERS if len(word) >= n)]


class ClauseScorer:
    """Evidence of toxicity in a text, given the weights of insulting stems."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.symbols = {word: symbol for symbol, words in
                        ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS)) for word in words}
        starts = sorted({re.escape(s.strip()) for s in insults} | set(THREATS))
        self.sign = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(starts)})") if starts else re.compile(r"(?!)")

    def lexicon(self, clause: str) -> Iterator[tuple[str, float]]:
        for word in _WORD.findall(clause):
            weight = max((self.insults.get(stem, 0.0) for stem in _stems(word)), default=0.0)
            if weight:
                yield INSULT, weight
            else:
                symbol = self.symbols.get(word, OTHER)
                yield symbol, 1.0 if symbol == THREAT else 0.0

    def clause(self, clause: str) -> float:
        symbols: Iterable[tuple[str, float]] = self.lexicon(clause)
        for transducer in GRAMMAR:
            symbols = transducer(symbols)
        return sum(weight for _, weight in symbols)

    def evidence(self, text: str | None) -> float:
        text = (text or "").lower()
        if not self.sign.search(text):
            return 0.0
        return sum(self.clause(clause) for clause in _CLAUSE.split(text) if self.sign.search(clause))


def learn_insults(sample: DataFrame, most: int = 300) -> dict[str, float]:
    """Stems that mark toxic texts in ``sample(text, toxic)``, with weights from 0 to 1; at most ``most`` of them.

    A stem has to occur in one in a hundred toxic texts, in three at least, and be thirty times as frequent in them as in others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[toxic].update({stem for word in set(_WORD.findall(text.lower())) for stem in _stems(word)})
        stems, clean = list(counts[1]), list(counts[0].items())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems + [s for s, _ in clean], pa.string()),
             pa.array([*counts[1].values()] + [0] * len(clean), pa.int64()),
             pa.array([0] * len(stems) + [n for _, n in clean], pa.int64())], ["stem", "toxic", "clean"])

    texts = sample.where("text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = texts.mapInArrow(run, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = (F.col("toxic") + 0.5) / (sizes[0] + 1) / ((F.col("clean") + 0.5) / (sizes[1] + 1))
    found = counts.where(F.col("toxic") >= max(3, sizes[0] / 100)).where(odds >= 30).orderBy(F.desc("toxic"), "stem").limit(most)
    weights = {row["stem"]: min(1.0, math.log(row["odds"]) / 6) for row in found.withColumn("odds", odds).collect()}
    # A stem says all that its longer forms say.
    return {s: w for s, w in weights.items() if not any(s[:n] in weights and s[:n] != s for n in STEM_LETTERS)}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps on the penalised likelihood."""
    design, beta = np.stack((np.ones(len(x)), x), axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - ridge * beta
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2), slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 6000) -> Callable[[Column], Column]:
    """A column function from text to the probability that it is toxic, learned from ``docs(doc_id, text)`` and
    ``labels(doc_id, toxic)``.

    Learns from a bounded sample of about ``per_label`` documents of each label, chosen by a hash of their ids; equal texts
    count once.  Null ids, texts and labels are left out; without any label the probability is 0.5 throughout, and a null
    text counts as empty.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / counts.get(1, 1)).otherwise(per_label / counts.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # ``per_label`` bounds the chosen ids, so they go to the texts: only texts of the sample are shuffled.
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy(F.xxhash64("text").alias("hash"), "toxic").agg(F.first("text").alias("text")).select("text", "toxic")
    sample = written(sample, "toxicity-sample")  # read three times
    scorer = ClauseScorer(learn_insults(sample))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.evidence).map(math.log1p)

    seen = sample.select(evidence("text").alias("evidence"), F.col("toxic").cast("double").alias("toxic")).toArrow()
    intercept, slope = fit_logistic(seen["evidence"].to_numpy(), seen["toxic"].to_numpy())
    return lambda text: 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * evidence(text))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a fifth of them, by id, is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity_model(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
