"""Known answers for hand-built hands, derived by hand from the table definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from handlog.operators import actions, hands, players, results, sessionize, stats, streets, summary
from tests.fixtures import BASE_MS, hand_rows, log_frame, repeated_hands


def _tables(spark, rows):
    log = log_frame(spark, rows)
    events = sessionize.hand_events(log)
    acts = actions.player_actions(events)
    hand_rows_ = hands.hands(events)
    res = results.hand_results(log)
    return log, events, acts, hand_rows_, res


def test_showdown_hand_events(spark):
    _, events, *_ = _tables(spark, hand_rows())
    rows = events.collect()
    assert len(rows) == 18
    assert {(r.hand_sequence, r.hand_id, r.max_action_interval, r.has_invalid_interval) for r in rows} == {
        (1, 9001, 2, 0)
    }
    assert sum(r.is_hand_start for r in rows) == 1 and sum(r.is_hand_end for r in rows) == 1


def test_showdown_hand_header_and_board(spark):
    *_, hand_rows_, _ = _tables(spark, hand_rows())
    (h,) = hand_rows_.collect()
    assert h.game_type == "TOURNAMENT"
    assert (h.end_timestamp - h.start_timestamp) == dt.timedelta(seconds=34)
    assert h.community_cards == [49, 46, 3, 32, 5]
    assert h.community_cards_str == ["Ah", "Kd", "2c", "Ts", "3h"]
    assert (h.button_seat, h.sb_seat, h.bb_seat, h.sb, h.bb) == (0, 1, 2, 50, 100)


def test_showdown_actions_by_street(spark):
    _, _, acts, *_ = _tables(spark, hand_rows())
    counts = {r.phase: r["count"] for r in acts.groupBy("phase").count().collect()}
    assert counts == {0: 6, 1: 3, 2: 2, 3: 2}
    orders = sorted((r.phase, r.action_order, r.player_id) for r in acts.collect())
    assert orders[0] == (0, 1, 104) and orders[-1] == (3, 2, 105)


def test_showdown_results_labels(spark):
    *_, res = _tables(spark, hand_rows())
    labels = {r.player_id: r.hole_cards_str for r in res.collect()}
    assert labels == {105: ["As", "Ks"], 103: ["Jd", "Jc"]}


def test_showdown_hand_summary(spark):
    _, _, acts, hand_rows_, res = _tables(spark, hand_rows())
    (s,) = summary.hand_summary(hand_rows_, acts, res).collect()
    assert (s.final_pot, s.active_players, s.vpip_players, s.pfr_players) == (1050, 2, 2, 1)
    assert (s.players_at_showdown, s.winners_at_showdown, s.winners_count) == (2, 1, 1)
    assert (s.last_phase, s.total_phases, s.betting_phases) == (3, 4, 2)
    assert (s.total_profit, s.winning_hand_strength) == (1050, 2)


def test_showdown_hand_streets(spark):
    _, events, acts, *_ = _tables(spark, hand_rows())
    got = {r.phase_name: tuple(r)[2:] for r in streets.hand_streets(events, acts).collect()}
    assert got["PREFLOP"] == (150, 650, 6, 6, 1, 4, 500, 1 / 6)
    assert got["FLOP"] == (650, 1050, 2, 3, 1, 0, 400, 1 / 3)
    assert got["TURN"] == got["RIVER"] == (1050, 1050, 2, 2, 0, 0, 0, 0.0)


def test_showdown_player_streets(spark):
    _, _, acts, *_ = _tables(spark, hand_rows())
    rows = {(r.player_id, r.phase_name): r for r in players.player_streets(acts).collect()}
    assert len(rows) == 12
    pre = rows[(105, "PREFLOP")]
    assert (pre.is_vpip, pre.is_pfr, pre.is_3bet) == (1, 1, 1)
    assert rows[(105, "FLOP")].cbet_flop == 1
    assert (rows[(103, "PREFLOP")].is_vpip, rows[(103, "PREFLOP")].passive_actions) == (1, 1)
    assert rows[(103, "FLOP")].passive_actions == 1


def test_showdown_player_hands(spark):
    _, _, acts, hand_rows_, res = _tables(spark, hand_rows())
    got = {r.player_id: r for r in players.player_hands(hand_rows_, acts, res).collect()}
    assert set(got) == {103, 105}
    a, b = got[105], got[103]
    assert (a.position, a.hand_str, a.hand_type, a.hand_category) == ("HJ", "AKs", "SUITED_CONNECTOR", "PREMIUM_CARDS")
    assert (a.starting_stack, a.final_stack, a.total_invested, a.m_ratio) == (500, 700, 500, 5.0)
    assert (a.is_vpip, a.is_pfr, a.is_3bet, a.cbet_flop, a.net_profit) == (1, 1, 0, 1, 1050)
    assert (a.aggression_factor, a.pressure_index) == (2.0, 125.0)
    assert (b.position, b.hand_str, b.hand_type, b.hand_category) == ("BB", "JJ", "POCKET_PAIR", "PREMIUM_PAIR")
    assert (b.starting_stack, b.final_stack, b.total_invested, b.m_ratio) == (500, 700, 400, 5.0)
    assert (b.is_vpip, b.is_pfr, b.is_3bet, b.cbet_flop, b.net_profit) == (1, 0, 0, 0, 0)
    assert (b.aggression_factor, b.pressure_index) == (0.0, 80.0)


def _player_stats(spark, rows):
    _, _, acts, hand_rows_, res = _tables(spark, rows)
    ph = players.player_hands(hand_rows_, acts, res)
    return stats.player_stats(stats.player_stat_inputs(players.player_streets(acts), ph, hand_rows_))


def test_player_stats_needs_ten_hands(spark):
    assert _player_stats(spark, repeated_hands(9)).count() == 0


def test_player_stats_of_ten_hands(spark):
    got = {r.player_id: r for r in _player_stats(spark, repeated_hands(10)).collect()}
    assert set(got) == {101, 102, 103, 104, 105, 106}
    assert {r.total_hands for r in got.values()} == {10}
    a = got[105]
    assert (a.vpip_ratio, a.pfr_ratio, a.threeBet_ratio, a.flopCB_ratio) == (1.0, 1.0, 1.0, 1.0)
    assert (a.aggression_factor, a.aggression_frequency) == (0.0, 1.0)
    assert (a.went_to_showdown_ratio, a.flop_seen_ratio, a.turn_seen_ratio, a.river_seen_ratio) == (1.0,) * 4
    assert (a.won_when_saw_flop_ratio, a.won_at_showdown_ratio, a.won_after_flop_ratio,
            a.won_after_turn_ratio, a.won_after_river_ratio) == (1.0,) * 5
    assert (a.total_profit, a.total_invested, a.avg_profit_per_hand, a.roi) == (42000, 20000, 1050.0, 2.1)
    b = got[103]
    assert (b.vpip_ratio, b.pfr_ratio, b.threeBet_ratio, b.flopCB_ratio) == (1.0, 0.0, 0.0, 0.0)
    assert (b.went_to_showdown_ratio, b.won_at_showdown_ratio) == (1.0, 0.0)
    assert (b.total_profit, b.total_invested, b.roi) == (0, 16000, 0.0)
    for p in (101, 102, 104, 106):
        r = got[p]
        assert (r.vpip_ratio, r.flopCB_ratio, r.aggression_frequency, r.roi) == (0.0, 0.0, 0.0, 0.0)


def test_profit_counts_once_a_hand_and_heroes_see_their_own_statistics(spark):
    _, _, acts, heads, res = _tables(spark, repeated_hands(10))
    inputs = stats.player_stat_inputs(players.player_streets(acts), players.player_hands(heads, acts, res), heads)
    profit = {r.player_id: tuple(r)[1:] for r in stats.profitability_per_hand(inputs).collect()}
    # 1,050 won and 500 put in, ten times; the two with results acted on four streets each.
    assert profit[105] == (10_500, 5_000, 1050.0, 2.1) and profit[103] == (0, 4_000, 0.0, 0.0) and profit[101] == (0, 0, 0.0, 0.0)
    recorders = spark.createDataFrame([(1, 105), (2, 105), (3, 999)], "recorder_id long, hero_user_id long")
    heroes = {r.recorder_id: tuple(r)[1:] for r in stats.hero_stats(recorders, stats.player_stats(inputs)).collect()}
    assert heroes == dict.fromkeys((1, 2), (105, 10, 1.0, 1.0, 1.0, 0.0, 1.0, 42_000, 2.1))


def test_ring_game_results_do_not_count(spark):
    got = {r.player_id: r for r in _player_stats(spark, repeated_hands(10, next_blind=-1)).collect()}
    a = got[105]
    assert (a.vpip_ratio, a.flopCB_hands, a.flopCB_ratio, a.total_profit) == (1.0, 10, 0.0, 0)


def test_slow_action_drops_the_hand_but_keeps_results(spark):
    log, events, *_ = _tables(spark, hand_rows(gaps_ms={2: 21_000}))
    assert events.count() == 0
    assert results.hand_results(log).count() == 2
    (bad,) = sessionize.invalid_hands_report(log).collect()
    assert (bad.hand_id, bad.max_action_interval, bad.actions) == (9001, 21, 13)


def test_gap_at_the_limit_is_kept(spark):
    _, events, *_ = _tables(spark, hand_rows(gaps_ms={2: 20_000, 7: 45_000}))
    assert {r.max_action_interval for r in events.collect()} == {20}


def test_sub_second_gap_counts_second_boundaries(spark):
    rows = hand_rows(start_ms=1_700_000_000_900, gaps_ms={1: 20_100})
    gaps = {r.file_pos: r.gap_seconds for r in sessionize.event_gaps(log_frame(spark, rows)).collect()}
    assert gaps[1] == 21
    assert sessionize.hand_events(log_frame(spark, rows)).count() == 0


def test_unfinished_hand_keeps_null_id_and_next_deal_opens_a_hand(spark):
    rows = hand_rows(drop=(17,)) + hand_rows(hand_id=9002, start_ms=1_700_000_100_000)
    events = sessionize.hand_events(log_frame(spark, rows))
    by_hand = {r.hand_sequence: (r["count"], r.hand_id) for r in events.groupBy("hand_sequence", "hand_id").count().collect()}
    assert by_hand == {1: (17, None), 2: (18, 9002)}
    assert hands.hands(events).count() == 1


def test_repeated_landing_changes_nothing(spark):
    once = sessionize.hand_events(log_frame(spark, repeated_hands(3)))
    twice = sessionize.hand_events(log_frame(spark, repeated_hands(3) * 2))
    assert once.count() == twice.count() == 54
    assert once.exceptAll(twice).count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("split", [{"bucket_ms": 1000}, {"bucket_ms": 7000}, {"most": 10}, {"bucket_ms": 7000, "most": 2}])
def test_how_the_work_is_split_does_not_change_it(spark, split):
    """Hands run across many buckets and slices; one has a slow action at an edge, one has no result."""
    rows = repeated_hands(4) + hand_rows(hand_id=1, start_ms=BASE_MS + 500_000, gaps_ms={5: 21_000})
    rows += hand_rows(hand_id=2, start_ms=BASE_MS + 600_000, drop=(17,)) + hand_rows(hand_id=3, start_ms=BASE_MS + 700_000)
    log = log_frame(spark, rows + rows[:30])
    assert _same(sessionize.sequence_events(log), sessionize.sequence_events(log, **split))
    assert _same(sessionize.hand_events(log), sessionize.hand_events(log, **split))


def test_a_crowded_hour_is_dealt_to_several_tasks(spark):
    """Half of the rows lie in one hour of one recorder, and half of those are copies of one record."""
    crowd = repeated_hands(30)
    others = [r for k in range(20) for r in hand_rows(hand_id=k, start_ms=BASE_MS + k * 7_200_000, recorder=2 + k)]
    log = log_frame(spark, crowd + [crowd[5]] * 500 + others)
    parts = sessionize.bucketed(log, most=100).where("recorder_id = 1").groupBy("_bucket").count().collect()
    assert len(parts) >= 4 and max(p["count"] for p in parts) <= 300
    assert _same(sessionize.hand_events(log), sessionize.hand_events(log, most=100))


def test_tied_timestamps_order_by_file_then_position(spark):
    first = hand_rows(hand_id=9001)
    last_ms = first[-1][4]
    second = hand_rows(hand_id=9002, start_ms=last_ms)
    events = sessionize.hand_events(log_frame(spark, first + second))
    got = {r.hand_id: r["count"] for r in events.groupBy("hand_id").count().collect()}
    assert got == {9001: 18, 9002: 18}


def test_position_and_starting_hand_limits(spark):
    df = spark.createDataFrame(
        [([48, 1],), ([24, 25],), ([20, 21],), ([32, 29],), ([-1, -1],), ([],), (None,), ([5],)],
        "hole_cards array<int>",
    )
    from handlog.functions import starting_hand_category, starting_hand_notation, starting_hand_type

    got = [tuple(r) for r in df.select(
        starting_hand_notation("hole_cards"), starting_hand_type("hole_cards"), starting_hand_category("hole_cards")
    ).collect()]
    assert got[:4] == [
        ("A2o", "OFFSUIT", "SMALL_CARDS"),
        ("88", "POCKET_PAIR", "MEDIUM_PAIR"),
        ("77", "POCKET_PAIR", "SMALL_PAIR"),
        ("T9o", "CONNECTOR", "MEDIUM_CARDS"),
    ]
    assert all(r == (None, None, None) for r in got[4:])


def test_heads_up_button_on_small_blind_is_button(spark):
    seat = F.lit(0)
    from handlog.operators.players import position_name

    (r,) = spark.range(1).select(position_name(seat, F.lit(0), F.lit(0), F.lit(1)).alias("p")).collect()
    assert r.p == "BTN"
