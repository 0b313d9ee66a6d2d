"""Event-level views and recorder reports over the landed log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.functions.cards import starting_hand_notation
from handlog.functions.codes import event_type_name
from handlog.functions.time import event_time
from handlog.schema import DEAL, HAND_KEY, RESULT, STAGED_ORDER

EVENT_KEY = ["source_file", "file_pos"]
LATE_AFTER = "INTERVAL 24 HOURS"


def event_times(log: DataFrame) -> DataFrame:
    """Each distinct record's epoch-ms timestamp as a zoneless UTC time."""
    return (
        log.select("source_file", "file_pos", "timestamp")
        .dropDuplicates(EVENT_KEY)
        .withColumn("event_timestamp", event_time("timestamp"))
    )


def event_type_names(log: DataFrame) -> DataFrame:
    """Each distinct record's event type code and its name (NULL when unknown)."""
    return (
        log.select("source_file", "file_pos", "ApiTypeId")
        .dropDuplicates(EVENT_KEY)
        .withColumn("ApiType", event_type_name("ApiTypeId"))
    )


def duplicate_events_report(log: DataFrame) -> DataFrame:
    """(source_file, file_pos) pairs landed more than once, with the number of copies."""
    return (
        log.groupBy(*EVENT_KEY)
        .agg(F.max("recorder_id").alias("recorder_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("recorder_id", "source_file", "file_pos", "copies")
    )


def recorder_activity(log: DataFrame, recorders: DataFrame) -> DataFrame:
    """Files, distinct events, deals, time range and late-landed files per recorder.

    A file is late when it landed more than 24 hours after its latest event.
    Copies are removed by the per-record aggregate, then folded per file and
    per recorder, each level aggregating map-side."""
    records = log.groupBy("recorder_id", *EVENT_KEY).agg(
        F.max("timestamp").alias("timestamp"),
        F.max("ApiTypeId").alias("ApiTypeId"),
        F.max("landed_at").alias("landed_at"),
    )
    files = records.groupBy("recorder_id", "source_file").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("ApiTypeId") == DEAL).alias("deals"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.max("landed_at").alias("landed_at"),
    )
    late = F.col("landed_at") > event_time("last_ms") + F.expr(LATE_AFTER)
    per_recorder = files.groupBy("recorder_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("events").alias("events"),
        F.sum("deals").alias("deals"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.count_if(late).alias("late_files"),
    )
    zero = F.lit(0).cast("long")
    return recorders.select("recorder_id", "hero_user_id").join(per_recorder, "recorder_id", "left").select(
        "recorder_id",
        "hero_user_id",
        F.coalesce(F.col("files"), zero).alias("files"),
        F.coalesce(F.col("events"), zero).cast("long").alias("events"),
        F.coalesce(F.col("deals"), zero).cast("long").alias("deals"),
        event_time("first_ms").alias("first_event"),
        event_time("last_ms").alias("last_event"),
        F.coalesce(F.col("late_files"), zero).alias("late_files"),
    )


def hero_hand_outcomes(hand_events: DataFrame, hands: DataFrame, recorders: DataFrame) -> DataFrame:
    """Per recorder and starting hand of its own player: hands dealt, hands won
    (a reward above 0 in the hand's own result) and chips won."""
    hero = recorders.select("recorder_id", "hero_user_id")
    known = hands.select(*HAND_KEY)
    rows = (
        hand_events.where(F.col("ApiTypeId").isin(DEAL, RESULT))
        .join(known, list(HAND_KEY), "left_semi")
        .join(hero, "recorder_id")
    )
    mine = F.filter(
        F.col("Results"),
        lambda r: (r["UserId"] == F.col("hero_user_id")) & (r["RewardChip"] > 0),
    )
    won_here = F.when(F.col("ApiTypeId") == RESULT, F.size(mine) > 0)
    reward_here = F.when(
        F.col("ApiTypeId") == RESULT,
        F.aggregate(mine, F.lit(0).cast("long"), lambda acc, r: acc + r["RewardChip"]),
    )
    deal_pos = F.when(F.col("ApiTypeId") == DEAL, F.struct(*[F.col(c) for c in STAGED_ORDER]))
    per_hand = rows.groupBy(*HAND_KEY, "hero_user_id").agg(
        F.max_by(F.col("HoleCards"), deal_pos).alias("hole_cards"),
        F.coalesce(F.max(won_here.cast("int")), F.lit(0)).alias("won"),
        F.coalesce(F.sum(reward_here), F.lit(0)).alias("profit"),
    )
    return (
        per_hand.withColumn("hand_str", starting_hand_notation("hole_cards"))
        .where(F.col("hand_str").isNotNull())
        .groupBy("recorder_id", "hand_str")
        .agg(
            F.max("hero_user_id").alias("hero_user_id"),
            F.count(F.lit(1)).alias("dealt"),
            F.sum("won").cast("long").alias("won"),
            F.sum("profit").cast("long").alias("profit"),
        )
    )
