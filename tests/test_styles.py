"""Playing styles against groups that are known by construction."""

from __future__ import annotations

import random

from handlog.operators.styles import FEATURES, player_styles

SCHEMA = "player_id bigint, " + ", ".join(f"{c} double" for c in FEATURES)


def _styles(spark, rows):
    return {r.player_id: (r.style, r.distance) for r in player_styles(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_four_separate_groups(spark):
    rng = random.Random(5)
    centres = [(0.1, 0.05, 0.0, 0.2, 0.5), (0.3, 0.2, 0.1, 0.6, 0.3), (0.6, 0.1, 0.0, 0.2, 0.6), (0.9, 0.7, 0.4, 0.8, 0.2)]
    rows = [(i, *[x + rng.uniform(-0.01, 0.01) for x in centres[i % 4]]) for i in range(200)]
    got = _styles(spark, rows)
    assert {i: s for i, (s, _) in got.items()} == {i: i % 4 + 1 for i in range(200)}
    assert 0 < max(d for _, d in got.values()) < 0.3


def test_few_different_players(spark):
    same, other = (0.1, 0.1, 0.1, 0.1, 0.1), (0.2, 0.1, 0.1, 0.1, 0.1)
    assert _styles(spark, []) == {}
    assert _styles(spark, [(1, *same), (2, *same), (3, *same)]) == {i: (1, 0.0) for i in (1, 2, 3)}
    got = _styles(spark, [(1, *other), (2, *same), (3, *same)])
    assert {i: s for i, (s, _) in got.items()} == {1: 2, 2: 1, 3: 1}
