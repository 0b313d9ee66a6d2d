"""Finished hands as nested records, for replay and sharing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.functions.cards import card_labels
from handlog.schema import DEAL, HAND_KEY, KNOWN_HAND, RESULT, STAGED_ORDER

HEADER = [
    *HAND_KEY, "hand_id", "start_timestamp", "end_timestamp", "game_type", "sb", "bb", "ante",
    "button_seat", "sb_seat", "bb_seat", "seat_user_ids",
]
ACTION_FIELDS = ["phase", "action_order", "player_id", "action_name", "bet_chip", "pot", "player_chip"]


def _in_order(item: Column) -> Column:
    """The items of a group in stream order."""
    return F.transform(F.sort_array(F.collect_list(F.struct(*STAGED_ORDER, item.alias("item")))), lambda e: e["item"])


def hand_records(hands: DataFrame, player_actions: DataFrame, hand_events: DataFrame) -> DataFrame:
    """One record per hand: header, the recorder's own cards, the board, every action and every result.

    A hand without actions or results has an empty array. All three inputs are
    grouped or joined by hand, so each is shuffled once, and a hand is no longer
    than what happens at one table."""
    acts = player_actions.groupBy(*KNOWN_HAND).agg(_in_order(F.struct(*ACTION_FIELDS)).alias("actions"))
    entry = F.transform(
        F.coalesce("Results", F.array()),
        lambda r: F.struct(
            r["UserId"].alias("player_id"),
            card_labels(r["HoleCards"]).alias("hole_cards_str"),
            r["RankType"].alias("rank_type"),
            r["HandRanking"].alias("hand_ranking"),
            r["RewardChip"].alias("reward_chip"),
        ),
    )
    ends = hand_events.where(F.col("ApiTypeId") == RESULT).groupBy(*KNOWN_HAND).agg(F.flatten(_in_order(entry)).alias("results"))
    own_cards = hand_events.where(F.col("ApiTypeId") == DEAL).select(
        *KNOWN_HAND, card_labels("HoleCards").alias("hero_cards_str")
    )
    key = list(KNOWN_HAND)
    records = hands.join(own_cards, key, "left").join(acts, key, "left").join(ends, key, "left")
    return records.select(
        *HEADER,
        "hero_cards_str",
        "community_cards_str",
        F.coalesce("actions", F.array()).alias("actions"),
        F.coalesce("results", F.array()).alias("results"),
    )
