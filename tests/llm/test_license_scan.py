"""Licence detection against a search word by word, and the rules against texts made from their patterns."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.llm import license_scan as scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SIGNATURES = scan.Signatures(tuple(scan.PHRASES.items()))


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_every_match_of_a_rule_holds_its_keyword():
    @settings(max_examples=20, database=None, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.data())
    def check(data):
        for rule in SIGNATURES.rules:
            pattern = rule.pattern.pattern.removeprefix("(?<= )").removesuffix("(?= )").replace("(?! provided)", "")
            assert rule.keyword in data.draw(st.from_regex(pattern, fullmatch=True, alphabet=st.characters(codec="ascii")))
    check()


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    parts = ["under the MIT License", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by nc cc by nc", "mit", "license", "é", "under the"]
    texts = {i: " ".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n", 203: "word " * 40_000 + "cc-by-nc", 204: "xcc by nc", 205: "cc by ncs"}
    rows = [(i, t, 5, "old") for i, t in texts.items()] * 2
    found = scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words int, row string").repartition(3))
    assert found.columns == ["doc_id", "text", "row", "n_words", "licenses"]
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        w = words(r["text"])
        want = [(i, label) for phrase, label in scan.PHRASES.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split()]
        assert r["n_words"] == len(w)
        assert sorted((x["first_word"], x["label"]) for x in r["licenses"] if x["kind"] == "phrase") == sorted(want)
    assert scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa", "cc-by-nc"}),  # the phrase counts, cc by alone doesn't
    ("under the terms of the GNU Lesser General Public License version 2.1", {"lgpl-2.1"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3"}),
    ("Er fährt mit der Bahn, sie lizenziert nichts.", set()),
    ("Creative Commons Attribution-ShareAlike 4.0 International License; GPLv2", {"cc-by-sa", "gpl-2"}),
])
def test_matches_inside_those_of_earlier_rules_do_not_count(text, labels):
    assert {label for label, *_ in SIGNATURES.scan(text.encode())[1]} == labels
