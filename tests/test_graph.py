"""The page walk against a direct solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from shoptrail.plans.graph import stationary_scores

MOVES = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 4, 1), (2, 2, 4)]  # page 4 has no way out


def test_page_walk_matches_a_direct_solution(spark):
    moves = spark.createDataFrame(MOVES, "from_page_id int, to_page_id int, num_transitions long")
    step = np.zeros((4, 4))
    for source, target, number in MOVES:
        step[target - 1, source - 1] = number
    step[:, 3] = 1
    step /= step.sum(axis=0)
    expected = np.linalg.solve(np.eye(4) - 0.85 * step, np.full(4, 0.15 / 4))
    found = {r.page_id: r.score for r in stationary_scores(moves).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == pytest.approx(expected, abs=1e-8)
    with pytest.raises(RuntimeError):
        stationary_scores(moves, max_iterations=2)
