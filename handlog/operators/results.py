"""Player results and starting-hand classification.

Results are read from every distinct result event of the log, not from the
staged hands, so hands dropped by validation still report their results.
Copies of a landed record are identical rows, so ``distinct`` drops them with
a hash aggregate that combines map-side.
Card logic is column expressions over whole tables (no per-row Python).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.functions.cards import (
    card_labels,
    starting_hand_category,
    starting_hand_notation,
    starting_hand_type,
)
from handlog.schema import RESULT

RESULT_KEY = ["source_file", "file_pos", "result_index"]


def hand_results(log: DataFrame) -> DataFrame:
    """One row per element of Results on every distinct result event.

    hand_id is the event's own HandId (it may be NULL); hole_cards_str labels
    the cards (NULL stays NULL, [] stays [])."""
    events = (
        log.where(F.col("ApiTypeId") == RESULT)
        .select("source_file", "file_pos", "HandId", "Results")
        .distinct()
    )
    exploded = events.select(
        "source_file", "file_pos", "HandId", F.posexplode("Results").alias("result_index", "r")
    )
    return exploded.select(
        "source_file",
        "file_pos",
        F.col("result_index").cast("int").alias("result_index"),
        F.col("HandId").alias("hand_id"),
        F.col("r.UserId").alias("player_id"),
        F.col("r.HoleCards").alias("hole_cards"),
        card_labels(F.col("r.HoleCards")).alias("hole_cards_str"),
        F.col("r.RankType").alias("rank_type"),
        F.col("r.HandRanking").alias("hand_ranking"),
        F.col("r.Ranking").alias("ranking"),
        F.col("r.RewardChip").alias("reward_chip"),
    )


def starting_hand_notation_of(results: DataFrame) -> DataFrame:
    return results.select(*RESULT_KEY, starting_hand_notation("hole_cards").alias("hand_str"))


def starting_hand_type_of(results: DataFrame) -> DataFrame:
    return results.select(*RESULT_KEY, starting_hand_type("hole_cards").alias("hand_type"))


def starting_hand_category_of(results: DataFrame) -> DataFrame:
    return results.select(*RESULT_KEY, starting_hand_category("hole_cards").alias("hand_category"))


def outcome_columns():
    reward = F.col("reward_chip")
    return [
        F.when(reward.isNotNull(), 1).otherwise(0).alias("went_to_showdown"),
        F.when(reward > 0, 1).otherwise(0).alias("won_at_showdown"),
        F.coalesce(reward, F.lit(0)).cast("long").alias("net_profit"),
    ]


def result_outcomes(results: DataFrame) -> DataFrame:
    """went_to_showdown (a reward is listed), won_at_showdown (reward > 0) and
    net_profit (the gross reward, 0 when NULL)."""
    return results.select(*RESULT_KEY, *outcome_columns())


def starting_hand_outcomes(results: DataFrame) -> DataFrame:
    """Per starting hand: results, showdowns, wins, total reward and win rate."""
    reward = F.col("reward_chip")
    return (
        results.select(starting_hand_notation("hole_cards").alias("hand_str"), "reward_chip")
        .where(F.col("hand_str").isNotNull())
        .groupBy("hand_str")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count(reward).alias("showdowns"),
            F.count_if(reward > 0).alias("wins"),
            F.coalesce(F.sum(reward), F.lit(0)).cast("long").alias("total_reward"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("results"))
        .select("hand_str", "results", "showdowns", "wins", "total_reward", "win_rate")
    )


def orphan_results(log: DataFrame, hands: DataFrame) -> DataFrame:
    """Distinct result events whose HandId is NULL or matches no hand of the hands table."""
    events = (
        log.where(F.col("ApiTypeId") == RESULT)
        .select("recorder_id", "source_file", "file_pos", "HandId", "Results")
        .distinct()
    )
    known = hands.select(F.col("hand_id").alias("HandId")).where(F.col("HandId").isNotNull()).distinct()
    orphans = events.join(known, "HandId", "left_anti")
    rewards = F.aggregate(
        F.col("Results"),
        F.lit(None).cast("long"),
        lambda acc, r: F.when(
            r["RewardChip"].isNull(), acc
        ).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + r["RewardChip"]),
    )
    return orphans.select(
        "recorder_id",
        "source_file",
        "file_pos",
        F.col("HandId").alias("hand_id"),
        F.coalesce(F.array_size("Results"), F.lit(0)).cast("int").alias("results"),
        rewards.alias("total_reward"),
    )
