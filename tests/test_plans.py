"""Plan shapes: no single-partition windows, no cartesian products, no Python UDFs,
and column pruning into the scan."""

from __future__ import annotations

import pytest

from handlog.plans import jobs
from tests.conftest import data_folder

HEAVY = ["hand_events", "player_actions", "hand_summary", "player_stats", "hand_streets", "recorder_activity"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_plan_has_no_global_bottleneck(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.hand_validity(spark, data_folder("sf0.001")))
    assert "Results" not in plan and "SeatUserIds" not in plan
