"""Maintaining the staged hand events as event files land.

Events are kept by day of play. Within its hour, every event carries the number
of deals so far, and a small table beside the events tells what each hour knows
of its hands. Numbers of the whole stream, ids and validity come from merging
that table when the events are read. A late file therefore changes nothing but
the days it has events for, however many hands follow. Logs span years, so folders
for shorter times would hold a few hundred events each, and handling the files
would take longer than the events in them.

Each micro-batch (1) adds its rows to those of their days under ``store`` and (2)
reads the touched days, and only those, to write their events and hands anew.
Both writes replace whole partitions, so a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from handlog.operators.sessionize import (
    HAND_EVENT_COLUMNS,
    HOUR_MS,
    SLICES,
    bucketed,
    counted,
    gameplay_filter,
    hand_parts,
    staged_columns,
    with_hands,
)
from handlog.plans.staging import stored
from handlog.schema import LOG_SCHEMA

BATCH = "batch_id"
DAY = "day"
DAY_HOURS = 24


def event_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed event rows from Parquet files as they appear in ``folder``."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _replace(rows: DataFrame, path: str, *keys: str) -> None:
    """Write the rows in place of the partitions that they fall into."""
    # A day lies in one file, unless it is large.
    dealt = rows.hint("rebalance", DAY)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def stage_batch(rows: DataFrame, batch_id: int, store: str, out: str) -> None:
    spark = rows.sparkSession
    day = F.coalesce(F.floor(F.col("timestamp") / (HOUR_MS * DAY_HOURS)), F.lit(-1))
    placed = gameplay_filter(rows).withColumns({DAY: day, BATCH: F.lit(batch_id)})
    _replace(placed, store, DAY, BATCH)
    touched = [f"{store}/{DAY}={r[DAY]}" for r in placed.select(DAY).distinct().collect()]
    if not touched:
        return
    schema = StructType([*LOG_SCHEMA.fields, StructField(DAY, LongType()), StructField(BATCH, LongType())])
    events = spark.read.schema(schema).option("basePath", store).parquet(*touched).where(F.col(BATCH) <= batch_id)
    events = stored(counted(bucketed(events.drop(BATCH))), "touched-days")
    _replace(events, f"{out}/events", DAY)
    _replace(hand_parts(events).withColumn(DAY, F.floor(F.col("_bucket") / (SLICES * DAY_HOURS))), f"{out}/hands", DAY)


def stream_hand_events(
    events: DataFrame, store: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps ``out`` equal to hand_events over all landed rows."""
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: stage_batch(df, batch_id, store, out)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_staged(spark: SparkSession, out: str) -> DataFrame:
    """The maintained hand_events table, in its column order."""
    events, parts = (spark.read.parquet(f"{out}/{table}") for table in ("events", "hands"))
    return staged_columns(with_hands(events, parts)).select(*HAND_EVENT_COLUMNS)
