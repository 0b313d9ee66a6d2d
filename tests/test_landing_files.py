"""Landing-file parsing, validity and re-delivery detection on made-up files."""

from __future__ import annotations

import datetime as dt

from handlog.sources import files

# Made up for the test: small landing files, including a truncated one, a
# byte-order mark with CRLF, a number sent as a string and a re-delivery.
GOOD = '[{"timestamp":1700000000000,"ApiTypeId":303,"Progress":{"Phase":0,"NextActionSeat":3,"Pot":150}},{"timestamp":1700000002000,"ApiTypeId":304,"SeatIndex":3,"ActionType":2}]'
BOM_CRLF = '﻿[{"timestamp":1700000004000,"ApiTypeId":304,"Progress":{"Pot":"1200"},"apitypeid":5}]\r\n'
TRUNCATED = '[{"timestamp":1700000006000,"ApiTypeId":3'
NOT_OBJECTS = "[1, 2]"


def _landing(spark):
    t = dt.datetime(2023, 11, 15)
    rows = [
        ("rec/7/2023/11/14/a.json", t, GOOD),
        ("rec/7/2023/11/14/b.json", t + dt.timedelta(minutes=1), BOM_CRLF),
        ("rec/7/2023/11/14/c.json", t + dt.timedelta(minutes=2), TRUNCATED),
        ("rec/7/2023/11/14/a-retry.json", t + dt.timedelta(minutes=3), GOOD + "\n"),
        ("rec/8/2023/11/14/d.json", t + dt.timedelta(minutes=4), NOT_OBJECTS),
    ]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content string")


def test_audit(spark):
    got = {r.file_name.split("/")[-1]: (r.status, r.records, r.original_file) for r in files.landing_file_audit(_landing(spark)).collect()}
    assert got == {
        "a.json": ("ok", 2, None),
        "b.json": ("ok", 1, None),
        "c.json": ("invalid", None, None),
        "a-retry.json": ("redelivery", 2, "rec/7/2023/11/14/a.json"),
        "d.json": ("invalid", None, None),
    }


def test_records_keep_text_and_position(spark):
    got = sorted((r.file_name.split("/")[-1], r.file_pos, r.record) for r in files.read_event_files(_landing(spark)).collect())
    assert [g[:2] for g in got] == [("a-retry.json", 0), ("a-retry.json", 1), ("a.json", 0), ("a.json", 1), ("b.json", 0)]
    assert got[2][2] == '{"timestamp":1700000000000,"ApiTypeId":303,"Progress":{"Phase":0,"NextActionSeat":3,"Pot":150}}'


def test_parse_types_and_wrong_types(spark):
    rows = {(r.file_name.split("/")[-1], r.file_pos): r for r in files.parse_events(_landing(spark)).collect()}
    bom = rows[("b.json", 0)]
    assert (bom.ApiTypeId, bom.Pot, bom.timestamp) == (304, None, 1700000004000)
    first = rows[("a.json", 0)]
    assert (first.Phase, first.NextActionSeat, first.Pot, first.SeatIndex) == (0, 3, 150, None)


def test_ingest_skips_invalid_and_redelivered(spark):
    rows = files.ingest_event_files(_landing(spark)).collect()
    assert sorted((r.source_file.split("/")[-1], r.file_pos) for r in rows) == [("a.json", 0), ("a.json", 1), ("b.json", 0)]
    assert {r.recorder_id for r in rows} == {7}
    assert rows[0].Game is None
