"""Operational and analytical reports over the rebuilt hands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.functions.cards import starting_hand_category
from handlog.functions.time import event_time
from handlog.operators.sessionize import MAX_ACTION_GAP_SECONDS, sequence_events
from handlog.schema import ACTION, DEAL, RESULT


def daily_recorder_health(log: DataFrame, max_gap: int = MAX_ACTION_GAP_SECONDS) -> DataFrame:
    """Per recorder and UTC day of the hand's deal: hands dealt, hands dropped
    for slow actions, hands without a result, mean seconds from deal to result
    of finished hands, and mean whole-second gap before an action.

    Watches capture clients over time: a client that starts dropping result
    events or lagging on actions shows up as a rising share of bad hands."""
    events = sequence_events(log, payload=[]).where(F.col("hand_sequence") >= 1)
    action_gap = F.when(F.col("ApiTypeId") == ACTION, F.col("gap_seconds"))
    per_hand = events.groupBy("recorder_id", "hand_sequence").agg(
        F.min(F.when(F.col("ApiTypeId") == DEAL, F.col("timestamp"))).alias("start_ms"),
        F.max(F.when(F.col("ApiTypeId") == RESULT, F.col("timestamp"))).alias("end_ms"),
        F.max(F.when(action_gap > max_gap, 1).otherwise(0)).alias("invalid"),
        F.sum(action_gap).alias("gap_sum"),
        F.count(action_gap).alias("gap_count"),
    )
    return (
        per_hand.withColumn("day", event_time("start_ms").cast("date"))
        .groupBy("recorder_id", "day")
        .agg(
            F.count(F.lit(1)).alias("hands"),
            F.sum("invalid").cast("long").alias("invalid_hands"),
            F.count_if(F.col("end_ms").isNull()).alias("unfinished_hands"),
            F.avg((F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("avg_hand_seconds"),
            (F.sum("gap_sum") / F.sum("gap_count")).alias("avg_action_gap_seconds"),
        )
    )


def showdown_strength(hand_results: DataFrame) -> DataFrame:
    """Made-hand rank types reached at showdown by starting-hand category:
    results listed, results that won chips, and their share."""
    return (
        hand_results.where(F.col("rank_type").between(0, 9))
        .select(starting_hand_category("hole_cards").alias("hand_category"), "rank_type", "reward_chip")
        .where(F.col("hand_category").isNotNull())
        .groupBy("hand_category", "rank_type")
        .agg(F.count(F.lit(1)).alias("results"), F.count_if(F.col("reward_chip") > 0).alias("wins"))
        .withColumn("win_share", F.col("wins") / F.col("results"))
    )
