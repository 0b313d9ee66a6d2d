"""Streaming jobs equal their batch counterparts across stops, restarts,
late files and files that land twice."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from handlog.operators import sessionize
from handlog.sources import files
from handlog.streaming import hand_events as staged_stream
from handlog.streaming import ingest
from tests.fixtures import BASE_MS, hand_rows, log_frame
from tests.test_landing_files import BOM_CRLF, GOOD, TRUNCATED


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_hand_events_with_late_and_repeated_files(spark, scratch_dir):
    early = hand_rows(hand_id=1, start_ms=BASE_MS)
    late = hand_rows(hand_id=2, start_ms=BASE_MS + 50_000)  # lands last, belongs in the middle
    after = hand_rows(hand_id=3, start_ms=BASE_MS + 100_000)
    other = hand_rows(hand_id=4, start_ms=BASE_MS, recorder=2)
    landing, paths = f"{scratch_dir}/landing", dict(
        store=f"{scratch_dir}/store", out=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/cp"
    )
    for chunk in (early + other, after):
        log_frame(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
    staged_stream.stream_hand_events(staged_stream.event_log_stream(spark, landing), **paths).awaitTermination()
    for chunk in (late, after):
        log_frame(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
    staged_stream.stream_hand_events(staged_stream.event_log_stream(spark, landing), **paths).awaitTermination()
    got = staged_stream.read_staged(spark, paths["out"])
    want = sessionize.hand_events(log_frame(spark, early + other + after + late + after))
    assert _same(got, want)
    assert {r.hand_sequence for r in got.where("hand_id = 3").collect()} == {3}


def test_stream_ingest_detects_redelivery_across_batches(spark, scratch_dir):
    t = dt.datetime(2023, 11, 15)
    schema = "file_name string, landed_at timestamp_ntz, content string"
    first = [("rec/7/a.json", t, GOOD), ("rec/7/c.json", t, TRUNCATED)]
    second = [("rec/7/a-retry.json", t + dt.timedelta(hours=1), GOOD), ("rec/7/b.json", t + dt.timedelta(hours=2), BOM_CRLF)]
    landing = f"{scratch_dir}/landing"
    paths = dict(table=f"{scratch_dir}/events", checkpoint=f"{scratch_dir}/cp", manifest=f"{scratch_dir}/manifest",
                 quarantined=f"{scratch_dir}/quarantine")
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    ingest.stream_ingest_event_files(ingest.landing_table_stream(spark, landing), **paths).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    ingest.stream_ingest_event_files(ingest.landing_table_stream(spark, landing), **paths).awaitTermination()
    got = ingest.read_ingested(spark, paths["table"])
    want = files.ingest_event_files(spark.createDataFrame(first + second, schema))
    assert _same(got, want)
    quarantined = [r.file_name for r in spark.read.parquet(paths["quarantined"]).collect()]
    assert quarantined == ["rec/7/c.json"]


def test_a_late_file_that_invalidates_the_only_hand_clears_it(spark, scratch_dir):
    whole = hand_rows(hand_id=1, gaps_ms={5: 60_000})
    missing = [r for r in whole if r[2] == 5]  # the slow action lands late
    early = [r for r in hand_rows(hand_id=1) if r[2] != 5]
    other = hand_rows(hand_id=4, recorder=2)
    landing, paths = f"{scratch_dir}/landing", dict(
        store=f"{scratch_dir}/store", out=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/cp"
    )
    for chunk in (early + other, missing):
        log_frame(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
        staged_stream.stream_hand_events(staged_stream.event_log_stream(spark, landing), **paths).awaitTermination()
        staged = {r.recorder_id for r in staged_stream.read_staged(spark, paths["out"]).collect()}
        assert staged == ({1, 2} if chunk is not missing else {2})


def test_a_late_file_reads_its_own_hours_only(spark, scratch_dir):
    """A late hand shifts the numbers of all later ones, whose stored day can no longer be read."""
    hours = [BASE_MS + k * 3_600_000 for k in range(4)]
    early = [r for k in (0, 2, 3) for r in hand_rows(hand_id=k, start_ms=hours[k])]
    late = hand_rows(hand_id=1, start_ms=hours[1])
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/out"
    staged_stream.stage_batch(log_frame(spark, early), 0, store, out)
    unread = list(Path(store).rglob(f"day={hours[3] // 86_400_000}/**/*.parquet"))
    assert unread
    for file in unread:
        file.write_text("made up for the test: not a Parquet file")
    staged_stream.stage_batch(log_frame(spark, late), 1, store, out)
    staged_stream.stage_batch(log_frame(spark, late), 1, store, out)
    got = staged_stream.read_staged(spark, out)
    assert _same(got, sessionize.hand_events(log_frame(spark, early + late)))
    assert {r.hand_sequence for r in got.where("hand_id = 3").collect()} == {4}


def test_a_day_of_play_is_one_folder(spark, scratch_dir):
    """Folders by the hour would hold a few events each, and take longer to write than to fill."""
    day = BASE_MS // 86_400_000 * 86_400_000
    rows = [r for k in range(24) for r in hand_rows(hand_id=k, start_ms=day + k * 3_600_000, recorder=k % 5)]
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/out"
    staged_stream.stage_batch(log_frame(spark, rows), 0, store, out)
    for table in (store, f"{out}/events", f"{out}/hands"):
        assert len(list(Path(table).rglob("*.parquet"))) == 1
    assert _same(staged_stream.read_staged(spark, out), sessionize.hand_events(log_frame(spark, rows)))
