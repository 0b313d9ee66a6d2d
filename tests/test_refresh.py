"""Landing files as an event source, and taking them into the event log."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from handlog.plans import jobs
from handlog.sources.files import folder_events
from tests.fixtures import BASE_MS, LANDED, hand_rows, log_frame, repeated_hands

LANDING = "file_name string, landed_at timestamp_ntz, content string"


def _content(spark, rows) -> str:
    """The rows' events as the client would write them."""
    fields = log_frame(spark, rows).drop("recorder_id", "source_file", "file_pos", "landed_at")
    return "[" + ",".join(fields.toJSON().collect()) + "]"


def test_folder_with_special_characters(spark, scratch_dir):
    root = Path(scratch_dir) / "new [v1.0] + a%20b {x}"
    inner = root / "rec/7/2023"
    inner.mkdir(parents=True)
    (inner / "a b+c.json").write_text('[{"timestamp":1700000000001,"ApiTypeId":303},{"ApiTypeId":999}]')
    (inner / "a.txt").write_text('[{"timestamp":5}]')
    first = [tuple(r)[:6] for r in folder_events(spark, str(root)).orderBy("file_pos").collect()]
    at = dt.datetime(2023, 11, 14, 22, 13, 20, 1000)
    assert first == [
        ("rec/7/2023/a b+c.json", 0, 1700000000001, at, 303, "EVT_DEAL"),
        ("rec/7/2023/a b+c.json", 1, None, None, 999, None),
    ]
    (root / "late.json").write_text('[{"timestamp":7}]')
    again = folder_events(spark, f"file://{root}/").select("file_name").distinct().collect()
    assert {r.file_name for r in again} == {"rec/7/2023/a b+c.json", "late.json"}


def test_refresh_counts_logged_and_landed_hands_together(spark, scratch_dir):
    logged = repeated_hands(6)
    known = logged[0][1]
    new = [r for k in range(4) for r in hand_rows(hand_id=9500 + k, start_ms=BASE_MS + 100_000 * (k + 10))]
    # Made up: a file that is logged already, its copy under a new name, a broken file and a record without a time.
    landing = [
        ("rec/1/new.json", LANDED, _content(spark, new)),
        (known, LANDED, _content(spark, logged[:18])),
        ("rec/1/zz-retry.json", LANDED + dt.timedelta(hours=1), _content(spark, logged[:18])),
        ("rec/1/broken.json", LANDED, "[{"),
        ("rec/1/timeless.json", LANDED, json.dumps([{"ApiTypeId": 304}])),
    ]
    log_frame(spark, logged).write.parquet(f"{scratch_dir}/hand_log.parquet")
    spark.createDataFrame(landing, LANDING).write.parquet(f"{scratch_dir}/log_files.parquet")
    root = f"{scratch_dir}/out"
    once = jobs.refresh_from_landing(spark, scratch_dir, root=root).collect()
    assert {(r.player_id, r.total_hands) for r in once} == {(p, 10) for p in range(101, 107)}
    assert spark.read.parquet(f"{root}/events").count() == len(new)
    refused = {(r.file_name, r.file_pos, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert refused == {("rec/1/broken.json", None, "not a JSON array of objects"), ("rec/1/timeless.json", 0, "no timestamp")}
    assert spark.read.parquet(f"{root}/violations").count() == 190
    again = jobs.refresh_from_landing(spark, scratch_dir, root=root).collect()
    assert sorted(again) == sorted(once)
    assert spark.read.parquet(f"{root}/events").count() == len(new)
