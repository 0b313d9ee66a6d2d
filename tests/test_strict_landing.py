"""Which landing files count as one JSON array of objects, and that records keep their exact text."""

from __future__ import annotations

import datetime as dt

import pytest

from handlog.sources import files
from handlog.streaming import ingest

SCHEMA = "file_name string, landed_at timestamp_ntz, content string"
LANDED = dt.datetime(2023, 11, 15)

# Made up for the test, some of it deliberately malformed.
VALID = {
    "spaced": ('[ {"timestamp": 1.50, "b": [1, {"c": "]},{"}]} ,\n{"ApiTypeId":304}]\n',
               ['{"timestamp": 1.50, "b": [1, {"c": "]},{"}]}', '{"ApiTypeId":304}']),
    "escaped": ('[{"x":"\\u00e9\\""}]', ['{"x":"\\u00e9\\""}']),
    "empty": ("[]", []),
}
INVALID = {
    "two_arrays": '[{"a":1}][{"a":2}]',
    "two_arrays_by_comma": '[{"a":1}],[{"a":2}]',
    "extra_bracket": '[{"a":1}]]',
    "text_like_object": '["{x"]',
    "text_of_object": '["{}"]',
    "null_element": '[{"a":1},null]',
    "single_quotes": "[{'a':1}]",
    "truncated": '[{"a":1},{"a"',
    "object": '{"a":1}',
    "nothing": "",
}


def _landing(spark):
    rows = [(f"rec/7/{k}.json", LANDED, v[0]) for k, v in VALID.items()]
    rows += [(f"rec/7/{k}.json", LANDED, v) for k, v in INVALID.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=["true", "false"])
def ansi(request, spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_all_readers_agree_on_validity(spark, ansi, scratch_dir):
    landing = _landing(spark)
    audit = {r.file_name[6:-5]: (r.status, r.records) for r in files.landing_file_audit(landing).collect()}
    assert audit == {k: ("ok", len(v[1])) for k, v in VALID.items()} | {k: ("invalid", None) for k in INVALID}
    with_rows = {f"rec/7/{k}.json" for k, v in VALID.items() if v[1]}
    for rows in (files.read_event_files(landing), files.parse_events(landing)):
        assert {r.file_name for r in rows.collect()} == with_rows
    assert {r.source_file for r in files.ingest_event_files(landing).collect()} == with_rows


def test_records_are_cut_from_the_file_text(spark):
    got: dict[str, list[str]] = {}
    for r in files.read_event_files(_landing(spark)).orderBy("file_name", "file_pos").collect():
        got.setdefault(r.file_name[6:-5], []).append(r.record)
    assert got == {k: v[1] for k, v in VALID.items() if v[1]}


def test_appending_the_same_files_twice_adds_nothing(spark, scratch_dir):
    paths = [f"{scratch_dir}/{k}" for k in ("events", "manifest", "quarantine")]
    landing = _landing(spark)
    ingest.append_event_files(landing, *paths)
    once = ingest.read_ingested(spark, paths[0]).count()
    ingest.append_event_files(landing, *paths)
    assert once == 3 == ingest.read_ingested(spark, paths[0]).count()
    refused = spark.read.parquet(paths[2])
    assert sorted(r.file_name[6:-5] for r in refused.collect()) == sorted(INVALID)
    assert refused.where("reason IS NULL").isEmpty()


def test_an_unreadable_manifest_stops_ingestion(spark, scratch_dir):
    paths = [f"{scratch_dir}/{k}" for k in ("events", "manifest", "quarantine")]
    with open(paths[1], "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception):
        ingest.append_event_files(_landing(spark), *paths)
