"""Player actions: decoding, street repair, ordering and per-action features.

Every per-hand window here is partitioned by the hand's id and its key. The id
is the same on all events of a hand, so it changes no window, and events stored
in buckets of it are not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handlog.functions.codes import action_name, phase_name
from handlog.schema import ACTION, AGGRESSIVE, DEAL, HAND_KEY, PASSIVE, STAGED_ORDER


def _hand_window() -> Window:
    return Window.partitionBy("hand_id", *HAND_KEY).orderBy(*STAGED_ORDER)


def decode_actions(hand_events: DataFrame) -> DataFrame:
    """Action events with their action code named (unknown or NULL codes stay unnamed)."""
    return hand_events.where(F.col("ApiTypeId") == ACTION).select(
        *HAND_KEY, "source_file", "file_pos", "ActionType", action_name("ActionType").alias("action_name")
    )


def _repaired(hand_events: DataFrame) -> DataFrame:
    """Action rows with the hand's opening-deal seats and blinds, the repaired
    phase and the per-street action number, all in one partitioning."""
    whole_hand = _hand_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    deal = F.when(
        F.col("ApiTypeId") == DEAL,
        F.struct(
            F.col("SeatUserIds").alias("seats"),
            F.col("BigBlind").alias("bb"),
        ),
    )
    rows = hand_events.where(F.col("ApiTypeId").isin(DEAL, ACTION)).withColumn(
        "_deal", F.first(deal, ignorenulls=True).over(whole_hand)
    )
    acts = rows.where(F.col("ApiTypeId") == ACTION)
    in_hand = _hand_window()
    first = F.row_number().over(in_hand) == 1
    previous_phase = F.lag("Phase").over(in_hand)
    acts = acts.withColumn(
        "repaired_phase",
        F.when(
            F.col("NextActionSeat") == -2, F.when(first, F.lit(0)).otherwise(previous_phase)
        ).otherwise(F.col("Phase")),
    )
    per_street = Window.partitionBy("hand_id", *HAND_KEY, "repaired_phase").orderBy(*STAGED_ORDER)
    return acts.withColumn("action_order", F.row_number().over(per_street))


def repair_final_phase(hand_events: DataFrame) -> DataFrame:
    """A hand-ending action (next seat -2) takes the raw phase of the hand's
    previous action, or 0 if it is the first; other actions keep their phase."""
    return _repaired(hand_events).select(
        *HAND_KEY, "source_file", "file_pos", F.col("Phase").alias("raw_phase"),
        F.col("repaired_phase").alias("phase"),
    )


def action_order(hand_events: DataFrame) -> DataFrame:
    """Actions numbered from 1 within each hand and repaired phase, in stream order."""
    return _repaired(hand_events).select(
        *HAND_KEY, "source_file", "file_pos", F.col("repaired_phase").alias("phase"),
        F.col("action_order").cast("int"),
    )


def player_actions(hand_events: DataFrame) -> DataFrame:
    """The staged action table: actions of hands with a known id, with the actor
    resolved from the opening deal's seat list (0-based; a -1 seat stays -1)."""
    acts = _repaired(hand_events).where(F.col("hand_id").isNotNull())
    return acts.select(
        *HAND_KEY,
        "source_file",
        "file_pos",
        "hand_id",
        "event_timestamp",
        F.col("repaired_phase").alias("phase"),
        F.col("action_order").cast("int").alias("action_order"),
        F.get(F.col("_deal.seats"), F.col("SeatIndex")).alias("player_id"),
        action_name("ActionType").alias("action_name"),
        F.col("BetChip").alias("bet_chip"),
        F.col("Pot").alias("pot"),
        F.col("Chip").alias("player_chip"),
        F.col("SeatIndex").alias("seat_index"),
        F.col("_deal.bb").alias("bb"),
    )


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def is_aggressive(col: str = "action_name") -> Column:
    return _flag(F.col(col).isin(*AGGRESSIVE))


def is_passive(col: str = "action_name") -> Column:
    return _flag(F.col(col).isin(*PASSIVE))


def classify_actions(player_actions: DataFrame) -> DataFrame:
    """Street name and 0/1 flags: aggressive (BET, RAISE, ALL_IN), passive (CALL), check, fold."""
    return player_actions.select(
        "source_file",
        "file_pos",
        phase_name("phase").alias("phase_name"),
        is_aggressive().alias("is_aggressive"),
        is_passive().alias("is_passive"),
        _flag(F.col("action_name") == "CHECK").alias("is_check"),
        _flag(F.col("action_name") == "FOLD").alias("is_fold"),
    )


def action_pressure(player_actions: DataFrame) -> DataFrame:
    """Stack-to-pot ratio and bet in big blinds per action; NULL on a zero or NULL divisor."""
    return player_actions.select(
        "source_file",
        "file_pos",
        F.try_divide(F.col("player_chip").cast("double"), F.nullif(F.col("pot"), F.lit(0))).alias(
            "stack_to_pot_ratio"
        ),
        F.try_divide(F.col("bet_chip").cast("double"), F.nullif(F.col("bb"), F.lit(0))).alias(
            "pressure_index"
        ),
    )


def action_diversity(player_actions: DataFrame) -> DataFrame:
    """(aggressive + passive + check + fold) / 4 on one action: 0.25 if named, else 0."""
    flags = classify_actions(player_actions)
    total = F.col("is_aggressive") + F.col("is_passive") + F.col("is_check") + F.col("is_fold")
    return flags.select("source_file", "file_pos", (total / F.lit(4.0)).alias("action_diversity"))


def with_previous_action(player_actions: DataFrame) -> DataFrame:
    """Adds the hand's previous action name and actor, ordered by (action_order, phase).

    The per-street number restarts on each street, so streets interleave in
    this order (the second flop action follows the second preflop action)."""
    w = Window.partitionBy(*HAND_KEY).orderBy("action_order", "phase")
    return player_actions.withColumn("prev_action_name", F.lag("action_name").over(w)).withColumn(
        "prev_player_id", F.lag("player_id").over(w)
    )


def previous_action(player_actions: DataFrame) -> DataFrame:
    return with_previous_action(player_actions).select(
        "source_file", "file_pos", "prev_action_name", "prev_player_id"
    )
