"""Net chips and tournament stacks of hand-built hands, worked out by hand."""

from __future__ import annotations

import pytest

from handlog.operators import actions, chips, hands, players, results, sessionize, stats
from tests.fixtures import BASE_MS, SHOWDOWN_HAND, hand_rows, log_frame, repeated_hands

TOURNAMENTS = "tournament_id bigint, recorder_id bigint, started_ms bigint, ended_ms bigint"
DAY_MS = 86_400_000


def _staged(spark, rows):
    events = sessionize.hand_events(log_frame(spark, rows))
    return hands.hands(events), actions.player_actions(events), events


def test_win_rates(spark):
    got = {r.player_id: r for r in chips.win_rates(*_staged(spark, repeated_hands(2))).collect()}
    # 105 bets 300 and 200 and collects 1,050; 103 posts 100 and calls 200 twice; 102 posts 50.
    nets = {101: 0, 102: -50, 103: -500, 104: 0, 105: 550, 106: 0}
    assert {p: r.net_chips for p, r in got.items()} == {p: 2 * n for p, n in nets.items()}
    assert {p: r.bb_per_100 for p, r in got.items()} == pytest.approx({p: float(n) for p, n in nets.items()})
    assert {(r.hands, r.std_error, r.game_type) for r in got.values()} == {(2, 0.0, "TOURNAMENT")}
    (one,) = chips.win_rates(*_staged(spark, hand_rows())).where("player_id = 105").collect()
    assert (one.hands, one.std_error) == (1, None)


def test_player_pairs(spark):
    # Made up: nobody but 103 and 105 bets in the first hands; 104 joins in two more.
    three_way = [r if r[:2] != (304, 0) or r[2] != 3 else (304, 0, 3, 3, 100, 900, 150, 4, None) for r in SHOWDOWN_HAND]
    rows = repeated_hands(2) + [
        r for k in (5, 6) for r in hand_rows(hand_id=9100 + k, start_ms=BASE_MS + 100_000 * k, template=three_way)
    ]
    staged = _staged(spark, rows)
    got = {(r.player_a, r.player_b): tuple(r)[2:] for r in chips.player_pairs(*staged, min_hands=4).collect()}
    assert len(got) == 15 and {v[0] for v in got.values()} == {4}
    assert got.pop((103, 105)) == (4, 2, 0, -1000, 1100)
    assert set(got.values()) == {(4, 0, 0, 0, 0)}
    assert chips.player_pairs(*staged, min_hands=5).isEmpty()


def test_stack_trajectory(spark):
    rows = repeated_hands(2) + hand_rows(hand_id=9100, start_ms=BASE_MS + 2 * DAY_MS)
    rows += hand_rows(hand_id=9200, start_ms=BASE_MS + 5 * DAY_MS)
    entered = [
        (1, 1, BASE_MS - DAY_MS, None),
        (7, 1, BASE_MS, None),  # starts with the first hand
        (6, 1, BASE_MS, None),  # same start, smaller id
        (8, 1, BASE_MS + 4 * DAY_MS, BASE_MS + 5 * DAY_MS),  # over when the last hand starts
        (9, 2, BASE_MS, None),  # another recorder's
    ]
    got = chips.stack_trajectory(*_staged(spark, rows), spark.createDataFrame(entered, TOURNAMENTS)).collect()
    assert {r.tournament_id for r in got} == {7} and len(got) == 18
    winner = sorted((r.hand_number, r.hand_id, r.recorded_stack, r.reward, r.stack_after) for r in got if r.player_id == 105)
    assert winner == [(1, 9001, 500, 1050, 1550), (2, 9002, 500, 1050, 1550), (3, 9100, 500, 1050, 1550)]


def test_player_positions(spark):
    rows = repeated_hands(2)
    seats, acts, _ = _staged(spark, rows)
    per_hand = players.player_hands(seats, acts, results.hand_results(log_frame(spark, rows)))
    got = {(r.player_id, r.position): tuple(r)[2:] for r in stats.player_positions_stats(per_hand).collect()}
    assert got == {(105, "HJ"): (2, 1.0, 1.0, 1.0, 2100), (103, "BB"): (2, 1.0, 0.0, 0.0, 0)}
