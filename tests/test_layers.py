"""The stored tables are replaced as a whole, and joins between them shuffle nothing."""

from __future__ import annotations

import pytest

from handlog.operators import players, summary
from handlog.plans import jobs, layers
from handlog.plans.staging import dealt_by, stored_by
from tests.fixtures import log_frame, repeated_hands


def test_two_runs_show_one_version(spark, scratch_dir):
    log_frame(spark, repeated_hands(2)).write.parquet(f"{scratch_dir}/hand_log.parquet")
    root = jobs.tables_root(spark, scratch_dir)
    assert layers.current_tables(spark, root) is None
    first = {r.table_name: r.rows for r in jobs.write_layers(spark, scratch_dir).collect()}
    old = layers.current_tables(spark, root)
    log_frame(spark, repeated_hands(3)).write.mode("overwrite").parquet(f"{scratch_dir}/hand_log.parquet")
    second = {r.table_name: r.rows for r in jobs.write_layers(spark, f"{scratch_dir}/").collect()}
    now = layers.current_tables(spark, root)
    assert first["hands"] == 2 and second["hands"] == 3
    assert {t: df.count() for t, df in now.read_all(spark).items()} == second
    # Whoever still reads the version before keeps it whole.
    assert {t: df.count() for t, df in old.read_all(spark).items()} == first


def test_a_run_that_fails_halfway_leaves_the_old_version(spark, scratch_dir, monkeypatch):
    log = log_frame(spark, repeated_hands(1))
    layers.build_layers(spark, log, scratch_dir)
    before = layers.current_tables(spark, scratch_dir)
    # Made to fail in the middle, for the test.
    monkeypatch.setattr(layers, "player_streets", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        layers.build_layers(spark, log, scratch_dir)
    assert layers.current_tables(spark, scratch_dir) == before
    assert all(df.count() >= 0 for df in before.read_all(spark).values())
    assert before.read(spark, "hand_events").count() == 18


def test_events_are_shuffled_once_for_hands_and_once_for_actions(spark, scratch_dir, monkeypatch):
    plans = {}

    def store(df, name, *keys, path):
        plans[name] = dealt_by(df, *keys)._jdf.queryExecution().executedPlan().toString()
        return stored_by(df, name, *keys, path=path)

    monkeypatch.setattr(layers, "stored_by", store)
    layers.build_layers(spark, log_frame(spark, repeated_hands(2)), scratch_dir)
    assert {t: plans[t].count("Exchange hashpartitioning") for t in ("hands", "player_actions")} == {"hands": 1, "player_actions": 1}


def test_joins_of_stored_tables_shuffle_nothing(spark, scratch_dir):
    """With the setting that lets Spark join by more columns than the buckets have."""
    log_frame(spark, repeated_hands(2)).write.parquet(f"{scratch_dir}/hand_log.parquet")
    staged = jobs._Staged(spark, scratch_dir)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for df in (
            players.player_hands(staged.hands, staged.actions, staged.results),
            summary.hand_summary(staged.hands, staged.actions, staged.results),
        ):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_all_tables_are_stored_with_zstd(spark, scratch_dir):
    tables = layers.build_layers(spark, log_frame(spark, repeated_hands(2)), scratch_dir).read_all(spark)
    assert all(df.inputFiles() and all(".zstd." in f for f in df.inputFiles()) for df in tables.values())
