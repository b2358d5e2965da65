"""The closure of a question bank in which one concept is filed under many subchapters."""

from __future__ import annotations

from helpers import shuffled_rows
from strata.plans import hierarchy
from strata.schemas import QUESTION_BANK_COLUMNS

SUBCHAPTERS, QUESTIONS = 40, 200


def _bank(spark, folder):
    """Made-up questions, all on one concept; the first is also filed under another."""
    rows = [(f"q{n}", "v", "book", "ch", f"s{n % SUBCHAPTERS}", "common", "text", "choice", "1") for n in range(QUESTIONS)]
    rows.append(("q0", "v", "book", "ch", "s0", "other", "text", "choice", "1"))
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in QUESTION_BANK_COLUMNS)).write.parquet(f"{folder}/question_bank.parquet")
    return str(folder)


def test_pairs_of_questions_and_ancestors_are_complete_and_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hierarchy, "QUESTIONS_PER_LOT", 30)
    closure = hierarchy.hierarchy_closure(spark, _bank(spark, tmp_path))
    rows = [tuple(r) for r in closure.collect()]
    assert len(rows) == len(set(rows))
    below = {r for r in rows if r[2] == "Question"}
    expected = {("Concept", "other", "Question", "q0", 1)}
    for n in range(QUESTIONS):
        expected |= {("Concept", "common", "Question", f"q{n}", 1), ("Chapter", "v-book-ch", "Question", f"q{n}", 3),
                     ("TextBook", "v-book", "Question", f"q{n}", 4)}
        expected |= {("SubChapter", f"v-book-ch-s{s}", "Question", f"q{n}", 2) for s in range(SUBCHAPTERS)}
    assert below == expected
    assert shuffled_rows(closure) < len(below)
