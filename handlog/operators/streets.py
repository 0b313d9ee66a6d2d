"""Per-street tables of each hand: pots, actions and aggression.

Pots use the raw phase recorded on each event; action counts use the repaired
phase of the action table. The two therefore disagree on a hand-ending action
that was moved back a street, which leaves a street with pots but no actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handlog.functions.codes import phase_name
from handlog.schema import BET_OR_RAISE, HAND_KEY, STAGED_ORDER


def street_transitions(hand_events: DataFrame) -> DataFrame:
    """Each event's street name, flagged where a run of one phase starts and ends."""
    rows = hand_events.where(F.col("hand_id").isNotNull() & F.col("Phase").isNotNull())
    w = Window.partitionBy(*HAND_KEY).orderBy(*STAGED_ORDER)
    prev_phase, next_phase = F.lag("Phase").over(w), F.lead("Phase").over(w)
    return rows.select(
        "source_file",
        "file_pos",
        "hand_id",
        phase_name("Phase").alias("phase_name"),
        F.when(prev_phase.isNull() | (prev_phase != F.col("Phase")), 1).otherwise(0).alias("is_street_start"),
        F.when(next_phase.isNull() | (next_phase != F.col("Phase")), 1).otherwise(0).alias("is_street_end"),
    )


def street_pots(hand_events: DataFrame) -> DataFrame:
    """Smallest and largest pot per (hand_id, raw phase); unnamed phases are dropped."""
    return (
        hand_events.where(F.col("hand_id").isNotNull() & F.col("Phase").isNotNull())
        .groupBy("hand_id", phase_name("Phase").alias("phase_name"))
        .agg(F.min("Pot").alias("starting_pot"), F.max("Pot").alias("ending_pot"))
        .where(F.col("phase_name").isNotNull())
    )


def street_action_counts(player_actions: DataFrame) -> DataFrame:
    """Actors (folders included), actions, BET/RAISE count, folds and chips bet
    per (hand_id, repaired phase)."""
    return (
        player_actions.groupBy("hand_id", phase_name("phase").alias("phase_name"))
        .agg(
            F.count_distinct("player_id").alias("active_players"),
            F.count(F.lit(1)).alias("total_actions"),
            F.count_if(F.col("action_name").isin(*BET_OR_RAISE)).alias("aggressive_actions"),
            F.count_if(F.col("action_name") == "FOLD").alias("fold_actions"),
            F.coalesce(F.sum("bet_chip"), F.lit(0)).cast("long").alias("total_bets"),
        )
        .where(F.col("phase_name").isNotNull())
    )


def hand_streets(hand_events: DataFrame, player_actions: DataFrame) -> DataFrame:
    """The intermediate per-street table: pots left-joined to action counts (0 when absent)."""
    counts = street_action_counts(player_actions)
    joined = street_pots(hand_events).join(counts, ["hand_id", "phase_name"], "left")
    zero = F.lit(0).cast("long")
    total = F.coalesce(F.col("total_actions"), zero)
    aggressive = F.coalesce(F.col("aggressive_actions"), zero)
    return joined.select(
        "hand_id",
        "phase_name",
        "starting_pot",
        "ending_pot",
        F.coalesce(F.col("active_players"), zero).alias("active_players"),
        total.alias("total_actions"),
        aggressive.alias("aggressive_actions"),
        F.coalesce(F.col("fold_actions"), zero).alias("fold_actions"),
        F.coalesce(F.col("total_bets"), zero).alias("total_bets"),
        F.when(total == 0, F.lit(0.0)).otherwise(aggressive / total).alias("aggression_frequency"),
    )
