"""The exchange of words between classes: it ends, and no single move would do better."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.class_model import LEAST_GAIN, exchange_clusters


def log_probability(follows: np.ndarray, of: np.ndarray, classes: int) -> float:
    """What the classes explain of the items' order; the items' own shares of their classes add a constant."""
    member = np.eye(classes)[of]
    pairs = member.T @ follows @ member
    parts = pairs, -pairs.sum(axis=0), -pairs.sum(axis=1)
    return sum(float((p * np.log(np.maximum(abs(p), 1))).sum()) for p in parts)


@pytest.mark.parametrize("seed", range(60))
def test_exchange_ends_where_no_move_gains(seed):
    rng = np.random.default_rng(seed)
    n, classes = int(rng.integers(6, 14)), int(rng.integers(3, 9))
    follows = rng.poisson(rng.gamma(0.3, 10, (n, n)))  # on seed 47, moves by a gain that is only nearly right go on for ever
    of = exchange_clusters(follows, classes)
    assert of[-1] == classes - 1 and (of[:-1] < classes - 1).all()
    reached = log_probability(follows, of, classes)
    for item in range(n - 1):
        for other in range(classes - 1):
            moved = of.copy()
            moved[item] = other
            assert log_probability(follows, moved, classes) <= reached + LEAST_GAIN * follows.sum() + 1e-5
