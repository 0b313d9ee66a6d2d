"""Nested hand records: each hand keeps its own actions and results, in order."""

from __future__ import annotations

from handlog.operators import actions, hands, records, sessionize
from handlog.plans import jobs
from tests.conftest import data_folder
from tests.fixtures import BASE_MS, SHOWDOWN_HAND, hand_rows, log_frame


def test_records_of_a_reused_id(spark):
    silent = [SHOWDOWN_HAND[0], SHOWDOWN_HAND[-1]]
    rows = hand_rows() + hand_rows(start_ms=BASE_MS + 100_000, file_name="rec/1/b.json", template=silent, results=[])
    events = sessionize.hand_events(log_frame(spark, rows))
    got = records.hand_records(hands.hands(events), actions.player_actions(events), events)
    full, empty = sorted(got.collect(), key=lambda r: r.hand_sequence)
    assert (full.hand_id, full.game_type, full.hero_cards_str) == (9001, "TOURNAMENT", ["8c", "9s"])
    assert full.community_cards_str == ["Ah", "Kd", "2c", "Ts", "3h"]
    assert [(a.phase, a.action_order, a.player_id, a.bet_chip) for a in full.actions if a.bet_chip] == [
        (0, 2, 105, 300), (0, 6, 103, 200), (1, 2, 105, 200), (1, 3, 103, 200),
    ]
    assert len(full.actions) == 13
    assert [(r.player_id, r.hole_cards_str, r.reward_chip) for r in full.results] == [
        (105, ["As", "Ks"], 1050), (103, ["Jd", "Jc"], 0),
    ]
    assert (empty.hand_id, empty.actions, empty.results) == (9001, [], [])


def test_exported_records_hold_every_action(spark, scratch_dir):
    folder = data_folder("sf0.001")
    got = jobs.hand_records(spark, folder, path=f"{scratch_dir}/records")
    assert got.count() == jobs.hands_table(spark, folder).count()
    assert got.selectExpr("sum(size(actions))").first()[0] == jobs.player_actions(spark, folder).count()
