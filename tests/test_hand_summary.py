"""Participation, streets and per-hand features of made-up hands, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from handlog.operators import players, summary

ACTIONS = """recorder_id long, hand_sequence long, hand_id long, event_timestamp timestamp_ntz, phase int, action_order int,
player_id long, action_name string, bet_chip long, player_chip long, seat_index int, bb long"""
RESULTS = "hand_id long, player_id long, hand_ranking int, reward_chip long"
HANDS = """recorder_id long, hand_sequence long, hand_id long, start_timestamp timestamp_ntz, button_seat int, sb_seat int,
bb_seat int"""
START = dt.datetime(2024, 1, 1)


def acts(hand, hand_id, rows):
    """(phase, order, player, action, bet, chips left, seat) of one hand."""
    at = START + dt.timedelta(minutes=hand)
    return [(1, hand, hand_id, at, p, n, who, what, bet, left, seat, 100) for p, n, who, what, bet, left, seat in rows]


def tables(spark):
    walk = acts(1, 10, [(0, 1, 7, "FOLD", 0, 900, 0), (0, 2, 8, "CHECK", 0, 800, 2), (1, 1, 8, "CHECK", 0, 800, 2)])
    shove = acts(2, 20, [(0, 1, 7, "ALL_IN", 900, 0, 0), (0, 2, 8, "FOLD", 0, 800, 1), (0, 3, None, "FOLD", None, None, None)])
    raised = acts(
        3,
        30,
        [
            (0, 1, 7, "RAISE", 300, 600, 0), (0, 2, 8, "RAISE", 700, 100, 1), (0, 3, 7, "CALL", 400, 200, 0),
            (1, 1, 8, "BET", 100, 0, 1), (1, 2, 7, "FOLD", 0, 200, 0), (None, 1, 9, None, 0, 50, 3),
        ],
    )
    # Two hands share the id 40; player 7 sits on the button of the first and in the big blind of the second.
    again = acts(4, 40, [(0, 1, 7, "BET", 10, 90, 1)]) + acts(5, 40, [(0, 1, 8, "FOLD", 0, 90, 1), (0, 2, 7, "CHECK", 0, 80, 2)])
    heads = [(1, n, i, START + dt.timedelta(minutes=n), n % 3, 1, 2) for n, i in ((1, 10), (2, 20), (3, 30), (4, 40), (5, 40))]
    results = [(10, 8, 1, 150), (20, 7, 1, 1000), (20, 7, 2, None), (30, 8, 1, 900), (30, 7, -1, None), (30, None, 5, 0), (None, 1, 1, 5)]
    return (
        spark.createDataFrame(walk + shove + raised + again, ACTIONS),
        spark.createDataFrame(heads, HANDS),
        spark.createDataFrame(results, RESULTS),
    )


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in df.collect()}


def test_participation_and_streets(spark):
    actions, hands, results = tables(spark)
    assert keyed(summary.active_players(actions, hands, results), "hand_id") == {(10,): (1,), (20,): (2,), (30,): (2,), (40,): (1,)}
    assert keyed(summary.preflop_participation(actions), "hand_id") == {(10,): (0, 0), (20,): (0, 0), (30,): (2, 2), (40,): (1, 1)}
    assert keyed(summary.hand_phase_summary(actions), "hand_id") == {(10,): (1, 2, 0), (20,): (0, 1, 0), (30,): (1, 2, 2), (40,): (0, 1, 1)}
    assert keyed(summary.showdown_summary(results), "hand_id") == {
        (10,): (1, 1, 1, 150, 1), (20,): (1, 1, 1, 1000, 2), (30,): (2, 1, 1, 900, 5)
    }
    assert keyed(summary.final_pot(results), "hand_id") == {(10,): (150,), (20,): (1000,), (30,): (900,)}


def test_features_of_players(spark):
    actions, _, _ = tables(spark)
    flags = keyed(players.hand_preflop_flags(actions), "hand_id", "player_id")
    assert flags[30, 7] == (1, 1, 0) and flags[30, 8] == (1, 1, 0) and flags[20, 7] == (0, 0, 0) and flags[20, None] == (0, 0, 0)
    assert keyed(players.hand_cbet(actions), "hand_id", "player_id")[30, 8] == (1,)
    folds = keyed(players.fold_to_cbet(actions), "hand_id", "player_id")
    # In order of number, then street, the bet on the flop comes before the second raise, and that before the fold.
    assert folds[30, 7] == (1,) and sum(f for (f,) in folds.values()) == 1
    assert keyed(players.stack_metrics(actions), "hand_id", "player_id")[30, 7] == (200, 600, 700, 700 / 3)
    assert keyed(players.stack_metrics(actions), "hand_id", "player_id")[20, None] == (None, None, None, None)
    assert keyed(players.hand_aggression(actions), "hand_id", "player_id")[30, 7] == (1.0,)
    assert keyed(players.hand_aggression(actions), "hand_id", "player_id")[30, 8] == (2.0,)
    assert keyed(players.stack_depth(actions), "hand_id", "player_id")[30, 7] == (2.0, 200)


def test_folding_to_a_preflop_raiser_of_the_same_hand(spark):
    rows = acts(1, 1, [(0, 1, 7, "RAISE", 300, 600, 0), (0, 2, 8, "FOLD", 0, 900, 1)])
    # The next hand has the same id and opens with a fold.
    rows += acts(2, 1, [(0, 1, 9, "FOLD", 0, 900, 1), (0, 2, 9, "ALL_IN", 5, 0, 1), (0, 3, 8, "FOLD", 0, 900, 2)])
    folds = keyed(players.fold_to_cbet(spark.createDataFrame(rows, ACTIONS)), "hand_id", "player_id")
    assert folds == {(1, 7): (0,), (1, 8): (1,), (1, 9): (0,)}


def test_position_is_that_of_the_hand_the_player_acted_in(spark):
    actions, hands, _ = tables(spark)
    found = keyed(players.table_position(actions, hands), "hand_id", "player_id", "seat_index")
    assert found[40, 7, 1] == ("BTN",) and found[40, 8, 1] == ("SB",) and found[40, 7, 2] == ("BTN",)
    assert found[10, 8, 2] == ("BB",) and found[20, None, None] == (None,)
