"""Licence detection by ordered signatures.

Every text is searched once for the keywords of all rules; only the patterns whose keyword occurs are then tried.  A sentence
of a licence names it better than a mention of its name, so rules are ordered: a match inside that of an earlier rule doesn't
count, such as ``cc by`` in ``cc by nc``.  Phrases that the caller gives always count.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_rules import NAMES, NOTICES, STATEMENTS
from strata.llm.text import packed, unpacked
from strata.sources.tables import read_table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
CONFIDENCE = {"phrase": 0.9, "notice": 1.0, "statement": 0.8, "name": 0.5}
LICENSE = "struct<label:string,kind:string,first_word:long,last_word:long>"
_WORD_BYTES = frozenset((string.digits + string.ascii_lowercase).encode()) | set(range(128, 256))
_TO_BLANKS = bytes(b if b in _WORD_BYTES else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    keyword: str
    pattern: re.Pattern[str]


def rules_of(kind: str, listing: str) -> list[Rule]:
    """Rules from lines ``label: keyword``, each with its patterns on the indented lines below."""
    out, label, keyword = [], "", ""
    for line in filter(None, listing.splitlines()):
        if line.startswith(" "):
            out.append(Rule(label, kind, keyword, re.compile(f"(?<= )(?:{line.strip()})(?= )")))
        else:
            label, keyword = line.split(": ")
    return out


class Signatures:
    """Phrases and ordered rules, with one search for all their keywords."""

    def __init__(self, phrases: tuple[tuple[str, str], ...]) -> None:
        fixed = [Rule(label, "phrase", words, re.compile(f"(?<= ){re.escape(words)}(?= )")) for words, label in phrases]
        self.rules = fixed + rules_of("notice", NOTICES) + rules_of("statement", STATEMENTS) + rules_of("name", NAMES)
        gated: dict[str, list[int]] = {}
        for number, rule in enumerate(self.rules):
            gated.setdefault(rule.keyword, []).append(number)
        self.keywords = ahocorasick.Automaton()
        for keyword, numbers in gated.items():
            self.keywords.add_word(keyword, numbers)
        self.keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, str, int, int]]]:
        """The number of words, and ``(label, kind, first word, last word)`` of each match that no earlier rule's match contains."""
        words = text.lower().translate(_TO_BLANKS).split()
        # One character a byte, which leaves ASCII as it is.
        line = f" {b' '.join(words).decode('latin-1')} "
        hits = {tuple(numbers) for _, numbers in self.keywords.iter(line)}
        if not hits:
            return len(words), []
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        starts, ends = np.empty(0, np.int64), np.empty(0, np.int64)  # of the matches kept so far, by start; ends never fall
        found = []
        for number in sorted(n for numbers in hits for n in numbers):
            rule = self.rules[number]
            spans = np.array([m.span() for m in rule.pattern.finditer(line)], np.int64).reshape(-1, 2)
            first, last = np.searchsorted(blanks, spans[:, 0]) - 1, np.searchsorted(blanks, spans[:, 1]) - 1
            if rule.kind != "phrase" and len(starts):
                before = np.searchsorted(starts, first, side="right") - 1
                free = (before < 0) | (ends[before] < last)
                first, last = first[free], last[free]
            found += [(rule.label, rule.kind, a, b) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            starts, ends = np.concatenate((starts, first)), np.concatenate((ends, last))
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
        return len(words), found


@cache
def _signatures(phrases: tuple[tuple[str, str], ...]) -> Signatures:
    return Signatures(phrases)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with the number of words of ``text`` (``n_words``) and its ``licenses``.

    Words are runs of digits, letters and any character beyond ASCII, with A-Z in lower case.  Each licence has a ``label``,
    the ``kind`` of its evidence (phrase, notice, statement or name), and its ``first_word`` and ``last_word``, from 0.
    ``phrases`` maps sequences of such words to labels; every place where one stands is listed.  A null text has no words.
    Existing columns ``n_words`` and ``licenses`` are replaced.
    """
    given = tuple(phrases.items())

    @F.pandas_udf(f"n_words long, licenses array<{LICENSE}>")
    def scan(column: pd.Series) -> pd.DataFrame:
        names = "label", "kind", "first_word", "last_word"
        rows = [_signatures(given).scan(text or b"") for text in column]
        return pd.DataFrame({"n_words": [n for n, _ in rows],
                             "licenses": [[dict(zip(names, d, strict=True)) for d in found] for _, found in rows]})

    kept = [c for c in docs.columns if c not in ("n_words", "licenses")]
    scanned = docs.select(packed(docs), scan(F.col("text").cast("binary")).alias("found"))
    return scanned.select(*unpacked(kept), "found.n_words", "found.licenses")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names, with the places of the phrases that a licence policy lists.

    ``score`` is the confidence of the best evidence: 1 for a sentence of the licence, less for a statement or a mere name.
    """
    scanned = scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda x: x["kind"] == "phrase")

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    sure = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    starts = F.transform(base, lambda x: x["first_word"])
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: sure[x["kind"]])), F.lit(0.0)).alias("score"))
