"""Sittings, earlier statistics, timing and comparisons, against plain Python over made-up hands."""

from __future__ import annotations

import random

import pytest

from handlog.operators import chips, histories
from tests.fixtures import BASE_MS, SEATS, SHOWDOWN_RESULTS, hand_rows
from tests.test_chips import _staged

HAND_SECONDS = 34
SWAPPED = [(105, [48, 44], 8, 2, 0), (103, [38, 39], 7, 1, 1050)]


@pytest.fixture(scope="module")
def played(spark):
    """90 hands of three recorders over several days, some at once, with 103 or 105 as the winner: start, recorder, winner."""
    rng = random.Random(4)
    starts = {1: 0, 2: 600, 3: 86_000}
    out, rows = [], []
    for k in range(90):
        recorder = rng.choice([1, 1, 2, 3])
        start = starts[recorder]
        starts[recorder] += HAND_SECONDS + rng.choice([1, 1, 60, 1766, 1799, 1800, 1801, 9000])
        winner = rng.choice([103, 105])
        out.append((start, recorder, winner))
        results = SHOWDOWN_RESULTS if winner == 105 else SWAPPED
        rows += hand_rows(hand_id=k % 80, start_ms=BASE_MS + 1000 * start, recorder=recorder, results=results, file_name=f"f{k}.json")
    return sorted(out), _staged(spark, rows)


def test_sittings(played):
    order, staged = played
    got = histories.player_sessions(*staged).where("player_id = 105").orderBy("session_number").collect()
    want, latest = [], None
    for start, _, winner in order:
        if latest is None or start > latest + 1800:
            want.append([start, start, 0, 0, 0.0, 0.0, 0.0])
        latest = max(latest or 0, start + HAND_SECONDS)
        one, net = want[-1], 550 if winner == 105 else -500
        one[1], one[2], one[3], one[4] = max(one[1], start + HAND_SECONDS), one[2] + 1, one[3] + net, one[4] + net / 100
        one[5] = max(one[5], one[4])
        one[6] = max(one[6], one[5] - one[4])
    zero = got[0].started_at
    seconds = lambda t: (t - zero).total_seconds() + order[0][0]
    found = [(seconds(r.started_at), seconds(r.ended_at), r.hands, r.net_chips, r.net_bb, r.max_drop_bb) for r in got]
    assert found == [(a, b, n, net, round(bb, 6), round(drop, 6)) for a, b, n, net, bb, _, drop in want]
    assert [r.session_number for r in got] == list(range(1, len(want) + 1)) and len(want) > 5 and max(w[2] for w in want) > 5


def test_what_was_known_before_a_hand(played):
    order, (hands, actions, _) = played
    got = histories.stats_before_hand(hands, actions).collect()
    assert len(got) == 90 * len(SEATS)
    for player, ratios in {105: (1.0, 1.0, 1.0), 103: (1.0, 0.0, 0.0), 101: (0.0, 0.0, 0.0)}.items():
        want = sorted(sum(s + HAND_SECONDS < start for s, *_ in order) for start, *_ in order)
        own = [r for r in got if r.player_id == player]
        assert sorted(r.hands_before for r in own) == want
        assert {(r.vpip_ratio, r.pfr_ratio, r.threeBet_ratio) for r in own} == {ratios, (0.0, 0.0, 0.0)}


def test_timing(played):
    _, (hands, actions, events) = played
    sessions = histories.player_sessions(hands, actions, events)
    longest = max((r.ended_at - r.started_at).total_seconds() for r in sessions.where("player_id = 105").collect())
    got = {r.player_id: r for r in histories.bot_signals(actions, events, sessions).collect()}
    assert set(got) == set(SEATS) and got[105].actions == 90 * 4 and got[105].longest_session_s == longest
    assert {(r.median_ms, r.spread_ms) for r in got.values()} == {(2000, 0)}
    hours = {r[0] for r in actions.where("player_id = 105").selectExpr("hour(event_timestamp)").collect()}
    assert got[105].active_hours == len(hours)


def test_heroes_beside_winners(spark):
    players = [(i, i / 10, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5) for i in range(9)]
    stats = spark.createDataFrame(players, "player_id long, " + ", ".join(f"{s} double" for s in histories.COMPARED))
    rates = spark.createDataFrame([(i, g, 5 if i < 5 else -5) for i in range(9) for g in "ab"], "player_id long, game_type string, net_chips long")
    recorders = spark.createDataFrame([(1, 0), (2, 3), (3, 8), (4, 8), (5, 77)], "recorder_id long, hero_user_id long")
    got = histories.hero_leaks(recorders, stats, rates).collect()
    assert len(got) == 4 * 7
    vpip = {r.recorder_id: (r.hero_value, r.winners_low, r.winners_high, r.verdict) for r in got if r.stat == "vpip_ratio"}
    # The winners 0 to 4 have 0.0 to 0.4; two of five don't exceed 0.1, four don't exceed 0.3.
    assert vpip == {1: (0.0, 0.1, 0.3, "LOW"), 2: (0.3, 0.1, 0.3, "OK"), 3: (0.8, 0.1, 0.3, "HIGH"), 4: (0.8, 0.1, 0.3, "HIGH")}
    none = histories.hero_leaks(recorders, stats, rates.where("net_chips < 0")).where("recorder_id = 1").collect()
    assert {(r.winners_low, r.verdict) for r in none} == {(None, None)}


def test_sittings_add_up_to_win_rates(played):
    _, staged = played
    totals = lambda df, *c: {r[0]: tuple(r)[1:] for r in df.groupBy("player_id").sum(*c).collect()}
    assert totals(histories.player_sessions(*staged), "hands", "net_chips") == totals(chips.win_rates(*staged), "hands", "net_chips")
