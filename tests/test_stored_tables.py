"""Jobs see rows that landed since the last call, and leave nothing cached."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from handlog.functions.ratios import rounded_quotient
from handlog.operators import chips, sessionize
from handlog.operators.actions import player_actions
from handlog.operators.hands import board, game_type, hand_headers, hands, street_cards
from handlog.operators.histories import bot_signals
from handlog.plans import jobs
from handlog.plans.staging import stored_by
from handlog.schema import ACTION, DEAL, RESULT
from tests.conftest import data_folder
from tests.fixtures import BASE_MS, hand_rows, log_frame


def test_new_rows_show_in_the_next_call(spark, scratch_dir):
    log = spark.read.parquet(f"{data_folder('sf0.001')}/hand_log.parquet")
    path = f"{scratch_dir}/hand_log.parquet"
    recorder = log.select("recorder_id").first()[0]
    log.where(log.recorder_id == recorder).write.parquet(path)
    before = jobs.hand_summary(spark, scratch_dir).count()
    log.write.mode("overwrite").parquet(path)
    after = jobs.hand_summary(spark, scratch_dir)
    assert after.count() > before
    assert after.count() == jobs.hand_summary(spark, data_folder("sf0.001")).count()
    assert after.inputFiles() and spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_ratios_of_large_sums_are_exact(spark):
    rng = random.Random(0)
    pairs = [(57, 800), (-1, 20000), (1, -20000), (0, 7), (5, 0), (10**15 + 1, 20000), (2**63 - 1, 2**63 - 1)]
    pairs += [(rng.randrange(-(10**k), 10**k), rng.randrange(1, 10**k)) for k in (12, 15, 18) for _ in range(2000)]

    def exact(n, d):
        steps = int(abs(Fraction(n, d)) * 10_000 + Fraction(1, 2))
        return (1 if n * d >= 0 else -1) * steps / 10_000

    rows = spark.createDataFrame(pairs, "n long, d long")
    got = rows.select("n", "d", rounded_quotient("n", "d").alias("q")).collect()
    assert all(r.q is None if r.d == 0 else r.q == exact(r.n, r.d) for r in got)


def test_tables_stored_by_hand_are_not_shuffled_again(spark):
    """Actions, hands and what follows within a hand are taken from stored events where they lie."""
    events = stored_by(sessionize.hand_events(log_frame(spark, hand_rows(hand_id=1))), "hand_events", "hand_id")
    for df in (player_actions(events), hands(events)):
        assert df.count() > 0 and "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", [hand_headers, game_type, street_cards, board, hands])
def test_no_actions_are_grouped_for_headers_and_boards(spark, table):
    """Actions are most of a log; each hand has its row all the same, those without streets and results too."""
    rows = [*hand_rows(hand_id=1), *hand_rows(hand_id=2, start_ms=BASE_MS + 100_000, drop=(7, 11, 14))]
    events = stored_by(sessionize.hand_events(log_frame(spark, rows)), "hand_events", "hand_id")
    df = table(events)
    filters = df._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "ApiTypeId" in filters and df.count() == 2


def test_stored_tables_are_joined_by_hand_and_player_where_they_lie(spark, monkeypatch):
    log = log_frame(spark, hand_rows(hand_id=1))
    monkeypatch.setattr(jobs, "_log", lambda *_: log)
    staged = jobs._Staged(spark, "", chips.rewards_only())
    sessions = spark.createDataFrame([], "player_id long, started_at timestamp_ntz, ended_at timestamp_ntz")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        net = chips.net_chips(staged.hands, staged.actions, staged.events)
        for df, shuffles in ((net, 0), (staged.player_hands, 0), (bot_signals(staged.actions, staged.events, sessions), 2)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == shuffles, plan
        assert net.count() > 0 and "HoleCards" not in staged.events.columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


@pytest.mark.parametrize("job", [jobs.player_stats, jobs.hero_leaks, jobs.stack_trajectory, jobs.stats_before_hand])
def test_boards_are_stored_only_for_jobs_that_show_them(spark, monkeypatch, job):
    log, tables = log_frame(spark, hand_rows(hand_id=1)), {}

    def kept(df, name, *keys, **how):
        tables[name] = stored_by(df, name, *keys, **how)
        return tables[name]

    monkeypatch.setattr(jobs, "_log", lambda *_: log)
    monkeypatch.setattr(jobs, "stored_by", kept)
    job(spark, data_folder("sf0.001"))
    types = {r.ApiTypeId for r in tables["hand_events"].select("ApiTypeId").distinct().collect()}
    assert types == {DEAL, ACTION, RESULT} and "community_cards" not in tables["hands"].columns


def test_large_logs_are_dealt_out_by_rows(spark, monkeypatch):
    log = log_frame(spark, [r for k in range(30) for r in hand_rows(hand_id=k, start_ms=BASE_MS + k * 3_600_000, recorder=k % 7)])
    want = sessionize.hand_events(log).collect()
    monkeypatch.setattr(sessionize, "DEALT_ROWS", 50)
    monkeypatch.setattr(sessionize, "TASK_ROWS", 20)
    assert sessionize.bucketed(log, most=40).rdd.getNumPartitions() == -(-log.count() // 20)
    got = sessionize.hand_events(log, most=40).collect()
    assert len(got) == len(want) and sorted(map(str, got)) == sorted(map(str, want))
