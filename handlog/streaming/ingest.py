"""Ingestion of landing files into the event table, in one run or continuously.

Each batch holds landing files (file_name, landed_at, content). Valid,
first-delivered files become event rows under ``<table>/batch_id=<n>``; invalid
files go to a quarantine table with the reason. Last, the names and content
digests of all files go to a manifest, so what came in an earlier batch adds
nothing again, and a batch that was cut short is written anew under its number.
The stream's file source hands out the oldest files first, so files arrive in
landing order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from handlog.plans.staging import stored
from handlog.schema import LANDING_SCHEMA
from handlog.sources.files import (
    LOG_COLUMNS,
    REQUIRED_COLUMNS,
    audit_columns,
    events_of_files,
    incomplete,
    landed_files,
    literal_path,
    quarantine,
)

BATCH = "batch_id"
MANIFEST = f"file_name string, _digest string, status string, {BATCH} bigint"


def landing_table_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landing rows (file_name, landed_at, content) from Parquet files as they appear in ``folder``."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def raw_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Landing rows from raw ``*.json`` files as they appear at any depth below ``folder``."""
    texts = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(literal_path(folder))
    )
    return landed_files(texts, folder)


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    """Files of finished batches; none where no manifest has been written yet."""
    try:
        return spark.read.schema(MANIFEST).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def ingest_batch(
    files: DataFrame, batch_id: int, table: str, manifest: str, quarantined: str, log: DataFrame | None = None
) -> None:
    """Ingest one batch of landing files; replaying a batch id rewrites the same output.

    ``log`` is an event log that the table extends: files it holds already add
    nothing, and records without a recorder, time or type are quarantined."""
    seen = _manifest(files.sparkSession, manifest).where(F.col(BATCH) < batch_id)
    audited = stored(audit_columns(files), "audit")
    known = seen.where("status != 'invalid'").select("_digest").distinct()
    fresh = audited.where("status = 'ok'").join(known, "_digest", "left_anti").select("file_name")
    refused = quarantine(audited.join(seen, ["file_name", "_digest"], "left_anti"))
    if log is not None:
        fresh = fresh.join(log.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_anti")
    part = f"{BATCH}={batch_id}"
    events = events_of_files(files.join(fresh, "file_name", "left_semi")).select(*LOG_COLUMNS)
    if log is not None:
        events = stored(events, "landed")
        refused = refused.unionByName(incomplete(events))
        events = events.dropna(subset=REQUIRED_COLUMNS)
    events.write.mode("overwrite").parquet(f"{table}/{part}")
    refused.write.mode("overwrite").parquet(f"{quarantined}/{part}")
    audited.select("file_name", "_digest", "status").write.mode("overwrite").parquet(f"{manifest}/{part}")


def append_event_files(
    files: DataFrame, table: str, manifest: str, quarantined: str, log: DataFrame | None = None
) -> None:
    """Append the landing files that no earlier run has taken in; a repeated run adds nothing."""
    last = _manifest(files.sparkSession, manifest).agg(F.max(BATCH)).first()[0]
    ingest_batch(files, 0 if last is None else last + 1, table, manifest, quarantined, log)


def stream_ingest_event_files(
    landing: DataFrame,
    table: str,
    checkpoint: str,
    manifest: str,
    quarantined: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over a streaming DataFrame of landing rows."""
    writer = landing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, table, manifest, quarantined)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The event table written by ingestion, shaped like the landed log."""
    return spark.read.parquet(table).select(*LOG_COLUMNS)
