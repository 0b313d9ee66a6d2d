"""Hand headers, boards and end times from the staged event table.

All per-hand values come from one conditional aggregate over hand_events grouped
by (recorder_id, hand_sequence). When hand_events was built in the same plan it
is already partitioned and sorted by that key, so the aggregate adds no shuffle.
"Latest" street cards are picked with ``max_by`` over stream position instead of
re-scanning the table once per street.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.functions.cards import card_labels
from handlog.schema import DEAL, HAND_KEY, RESULT, STAGED_ORDER, STREET_DEAL


def _no_cards() -> Column:
    return F.array().cast("array<int>")


def _stream_pos() -> Column:
    return F.struct(*[F.col(c) for c in STAGED_ORDER])


def _latest(cards: Column, cond: Column) -> Column:
    return F.max_by(cards, F.when(cond, _stream_pos()))


def _street(phase: int) -> Column:
    cond = (
        (F.col("ApiTypeId") == STREET_DEAL)
        & (F.col("Phase") == phase)
        & F.col("CommunityCards").isNotNull()
    )
    return _latest(F.col("CommunityCards"), cond)


def _final() -> Column:
    cond = (F.col("ApiTypeId") == RESULT) & (F.size("CommunityCards") > 0)
    return _latest(F.col("CommunityCards"), cond)


# Columns taken from a hand's opening deal, and their names in the hands table.
DEAL_COLUMNS = {
    "event_timestamp": "start_timestamp",
    "SeatUserIds": "seat_user_ids",
    "ButtonSeat": "button_seat",
    "SmallBlindSeat": "sb_seat",
    "BigBlindSeat": "bb_seat",
    "SmallBlind": "sb",
    "BigBlind": "bb",
    "Ante": "ante",
    "CurrentBlindLv": "current_blind_lv",
    "NextBlindUnixSeconds": "next_blind_unix_seconds",
}


def _opening_deals(hand_events: DataFrame, columns: dict[str, str] = DEAL_COLUMNS) -> DataFrame:
    """The hand's id and the given columns of its opening deal; no other events are grouped for it."""
    deals = hand_events.where(F.col("ApiTypeId") == DEAL).groupBy(*HAND_KEY)
    return deals.agg(F.max("hand_id").alias("hand_id"), _deal_aggregate(columns)).select(*HAND_KEY, "hand_id", "_deal.*")


def _without_actions(hand_events: DataFrame) -> DataFrame:
    """Deals, street deals and results: a fraction of all events, and all that headers and boards are made from."""
    return hand_events.where(F.col("ApiTypeId").isin(DEAL, STREET_DEAL, RESULT))


def _deal_aggregate(columns: dict[str, str] = DEAL_COLUMNS) -> Column:
    """The hand's opening deal (each hand has exactly one) as one struct."""
    deal = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    return F.max_by(deal, F.when(F.col("ApiTypeId") == DEAL, _stream_pos())).alias("_deal")


def _card_aggregates() -> list[Column]:
    return [
        _street(1).alias("flop"),
        _street(2).alias("turn"),
        _street(3).alias("river"),
        _final().alias("final"),
    ]


def _end_aggregate() -> Column:
    return F.max(F.when(F.col("ApiTypeId") == RESULT, F.col("event_timestamp"))).alias(
        "end_timestamp"
    )


def game_type_of(next_blind: Column | str) -> Column:
    """RING_GAME when the blind timer is -1; anything else, NULL included, is a TOURNAMENT."""
    c = F.col(next_blind) if isinstance(next_blind, str) else next_blind
    return F.when(c == -1, "RING_GAME").otherwise("TOURNAMENT")


def street_board(flop: Column, turn: Column, river: Column, final: Column) -> Column:
    """Flop, turn and river concatenated; if none was dealt, the result's cards
    (NULL when there are none). Result cards are ignored once a street was dealt."""
    streets = F.concat(
        F.coalesce(flop, _no_cards()), F.coalesce(turn, _no_cards()), F.coalesce(river, _no_cards())
    )
    return F.when(F.size(streets) > 0, streets).otherwise(final)


def hand_headers(hand_events: DataFrame) -> DataFrame:
    """Seats, blinds, ante, level, start time and blind timer of each hand's opening deal."""
    return _opening_deals(hand_events)


def game_type(hand_events: DataFrame) -> DataFrame:
    """RING_GAME or TOURNAMENT per hand, from the opening deal's blind timer."""
    timers = _opening_deals(hand_events, {"NextBlindUnixSeconds": "timer"})
    return timers.select(*HAND_KEY, game_type_of("timer").alias("game_type"))


def hand_end_time(hand_events: DataFrame) -> DataFrame:
    """Time of each hand's latest result event; hands without one have no row."""
    return (
        hand_events.where(F.col("ApiTypeId") == RESULT)
        .groupBy(*HAND_KEY)
        .agg(F.max("event_timestamp").alias("end_timestamp"))
    )


def street_cards(hand_events: DataFrame) -> DataFrame:
    """Latest flop, turn and river deal cards and latest non-empty result cards per hand."""
    return _without_actions(hand_events).groupBy(*HAND_KEY).agg(*_card_aggregates())


def board(hand_events: DataFrame) -> DataFrame:
    """Each hand's board; [] when neither streets nor the result dealt cards."""
    cards = street_cards(hand_events)
    return cards.select(
        *HAND_KEY,
        F.coalesce(
            street_board(F.col("flop"), F.col("turn"), F.col("river"), F.col("final")), _no_cards()
        ).alias("board"),
    )


def hands(hand_events: DataFrame) -> DataFrame:
    """The staged hands table: one header row per hand with a known id.

    A reused id gives two rows, one per hand. An empty board is NULL.
    """
    per_hand = (
        _without_actions(hand_events)
        .where(F.col("hand_id").isNotNull())
        .groupBy("hand_id", *HAND_KEY)
        .agg(_deal_aggregate(), _end_aggregate(), *_card_aggregates())
        .select("*", "_deal.*")
    )
    community = street_board(F.col("flop"), F.col("turn"), F.col("river"), F.col("final"))
    return per_hand.select(
        *HAND_KEY,
        "hand_id",
        "start_timestamp",
        "end_timestamp",
        game_type_of("next_blind_unix_seconds").alias("game_type"),
        community.alias("community_cards"),
        card_labels(community).alias("community_cards_str"),
        "seat_user_ids",
        "button_seat",
        "sb_seat",
        "bb_seat",
        "sb",
        "bb",
        "ante",
        "current_blind_lv",
    )


def label_cards(log_events: DataFrame) -> DataFrame:
    """The recorder's own hole cards on every distinct deal event, labelled ('Ah')."""
    deals = (
        log_events.where(F.col("ApiTypeId") == DEAL)
        .select("source_file", "file_pos", F.col("Player.HoleCards").alias("hole_cards"))
        .distinct()
    )
    return deals.withColumn("hole_cards_str", card_labels("hole_cards"))
