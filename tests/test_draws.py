"""Weighted draws: different choices, in proportion to weight at every position, whatever the partitions."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from math import sqrt

from strata.operators.draws import weighted_draws
from strata.plans.graph_jobs import concept_draws

WEIGHTS = {"a": 1, "b": 2, "c": 5, "d": 12}


def draws(spark, keys: int, count: int, partitions: int = 3, seed: str = "1") -> dict[str, tuple]:
    rows = spark.range(keys).selectExpr("cast(id as string) key", "id choice_of").repartition(partitions)
    tickets = spark.createDataFrame([(c,) for c, n in WEIGHTS.items() for _ in range(n)] + [(None,)], "choice string")
    found: dict[str, dict] = {}
    for r in weighted_draws(rows, tickets.repartition(partitions), count, seed).collect():
        found.setdefault(r["key"], {})[r["position"]] = r["choice"]
    assert all(sorted(d) == list(range(1, len(d) + 1)) for d in found.values())
    return {key: tuple(d[p] for p in sorted(d)) for key, d in found.items()}


def test_draws_follow_the_weights_left(spark):
    n = 20_000
    found = Counter(draws(spark, n, 3).values())
    for drawn in permutations(WEIGHTS, 3):
        p, left = 1.0, sum(WEIGHTS.values())
        for choice in drawn:
            p, left = p * WEIGHTS[choice] / left, left - WEIGHTS[choice]
        assert abs(found[drawn] - n * p) <= 5 * sqrt(n * p * (1 - p)) + 5
    assert sum(found.values()) == n and set(found) <= set(permutations(WEIGHTS, 3))


def test_draws_depend_on_seed_and_key_alone(spark):
    once = draws(spark, 50, 9)
    assert once == draws(spark, 50, 9, partitions=1) != draws(spark, 50, 9, seed="2")
    assert all(sorted(d) == sorted(WEIGHTS) for d in once.values())
    rows = spark.createDataFrame([("k",)], "key string")
    assert weighted_draws(rows, spark.createDataFrame([], "choice string"), 2, "1").count() == 0


def test_questions_get_different_concepts(spark, odd):
    rows = concept_draws(spark, odd).collect()
    drawn: dict[tuple, list] = {}
    for r in rows:
        drawn.setdefault((r["question_kind"], r["question_id"]), []).append((r["position"], r["concept"]))
    assert {kind for kind, _ in drawn} == {"exam", "bank"}
    assert all(sorted(p for p, _ in d) == [1, 2, 3] and len({c for _, c in d}) == 3 for d in drawn.values())
