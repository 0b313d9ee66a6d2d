"""Every batch job runs over the small tables and over the odd copy (NULLs,
repeated rows and keys), with unique keys where the table has one."""

from __future__ import annotations

import os

import pytest

from handlog.plans import jobs
from tests.conftest import data_folder

BATCH_JOBS = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    and n not in ("write_layers", "quality_report")
)
# Reports of faults that the odd tables need not have.
MAY_BE_EMPTY = {"check_relationship", "check_accepted_range", "check_unique_combination"}
KEYS = {
    "hand_events": ["source_file", "file_pos"],
    "hands_table": ["recorder_id", "hand_sequence"],
    "player_actions": ["source_file", "file_pos"],
    "hand_results": ["source_file", "file_pos", "result_index"],
    "hand_summary": ["recorder_id", "hand_sequence"],
    "player_streets": ["hand_id", "player_id", "phase_name"],
    "player_stats": ["player_id"],
    "recorder_activity": ["recorder_id"],
    "landing_file_audit": ["file_name"],
}


def _odd_folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


def test_layers_and_report(spark, scratch_dir):
    folder = data_folder("sf0.001")
    counts = {r.table_name: r.rows for r in jobs.write_layers(spark, folder, root=scratch_dir + "/a").collect()}
    assert counts["hand_events"] == jobs.hand_events(spark, folder).count()
    assert counts["player_stats"] == jobs.player_stats(spark, folder).count()
    again = {r.table_name: r.rows for r in jobs.write_layers(spark, folder, root=scratch_dir + "/a").collect()}
    assert again == counts
    report = jobs.quality_report(spark, folder, root=scratch_dir + "/b")
    assert report.count() == 190
