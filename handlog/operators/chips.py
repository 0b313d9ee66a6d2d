"""Chips over time: what players really win, and their stacks through a tournament."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handlog.functions.time import event_time
from handlog.operators.stats import MIN_HANDS
from handlog.schema import HAND_KEY, KNOWN_HAND, RESULT, STAGED_ORDER

NO_PLAYER = -1


def _is_player() -> Column:
    return F.col("player_id") != NO_PLAYER


def _or_zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("long")


def rewards_only() -> Column:
    """Results without cards and rankings: all that this module reads of them."""
    return F.transform("Results", lambda r: F.struct(r["UserId"].alias("UserId"), r["RewardChip"].alias("RewardChip"))).alias("Results")


def _rewards(hand_events: DataFrame) -> DataFrame:
    """One row per entry of a hand's own result events: hand, player_id, reward."""
    entries = hand_events.where(F.col("ApiTypeId") == RESULT).select(*KNOWN_HAND, F.explode("Results").alias("r"))
    rewards = entries.select(*KNOWN_HAND, F.col("r.UserId").alias("player_id"), F.col("r.RewardChip").alias("reward"))
    return rewards.select(*KNOWN_HAND, "player_id", _or_zero("reward").alias("reward"))


def net_chips(hands: DataFrame, player_actions: DataFrame, hand_events: DataFrame) -> DataFrame:
    """One row per hand and seated player: net chips, chips put in by own actions, bb and game type.

    Every seated player counts, acting or not. Net chips are rewards less bets,
    antes and posted blinds. Each table is summed by hand and player before it is
    joined; those stored in buckets of hand_id are not shuffled for it."""
    seated = hands.where("bb > 0").select(
        *KNOWN_HAND, "game_type", "bb", "sb", "ante", "sb_seat", "bb_seat",
        F.posexplode("seat_user_ids").alias("seat", "player_id"),
    )
    posted = (
        _or_zero("ante")
        + F.when(F.col("seat") == F.col("sb_seat"), _or_zero("sb")).otherwise(0)
        + F.when(F.col("seat") == F.col("bb_seat"), _or_zero("bb")).otherwise(0)
    )
    key = [*KNOWN_HAND, "player_id"]
    seats = seated.where(_is_player()).groupBy(*key).agg(
        F.sum(posted).alias("posted"), F.max("bb").alias("bb"), F.max("game_type").alias("game_type")
    )
    bet = F.greatest(_or_zero("bet_chip"), F.lit(0))
    bets = player_actions.where(_is_player()).groupBy(*key).agg(F.sum(bet).alias("bet"))
    rewards = _rewards(hand_events).where(_is_player()).groupBy(*key).agg(F.sum("reward").alias("reward"))
    put_in = F.coalesce("bet", F.lit(0))
    return seats.join(bets, key, "left").join(rewards, key, "left").select(
        *key, (F.coalesce("reward", F.lit(0)) - F.col("posted") - put_in).alias("net"), put_in.alias("put_in"), "bb", "game_type"
    )


def win_rates(hands: DataFrame, player_actions: DataFrame, hand_events: DataFrame) -> DataFrame:
    """Per player and game type: net chips, and big blinds won per 100 hands with their standard error."""
    big_blinds = F.col("net") / F.col("bb")
    return net_chips(hands, player_actions, hand_events).groupBy("player_id", "game_type").agg(
        F.count(F.lit(1)).alias("hands"),
        F.sum("net").alias("net_chips"),
        (F.avg(big_blinds) * 100).alias("bb_per_100"),
        (F.stddev_samp(big_blinds) * 100 / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )


def player_pairs(
    hands: DataFrame, player_actions: DataFrame, hand_events: DataFrame, min_hands: int = MIN_HANDS
) -> DataFrame:
    """For players dealt into at least ``min_hands`` common hands: those hands, and the chips of their duels.

    A duel is a common hand in which these two, and nobody else, put in chips by
    their own actions; an actor whose id is not known counts as somebody else. A hand has no more pairs than its seats allow, and pairs
    are counted before they are shuffled."""
    seats = net_chips(hands, player_actions, hand_events).groupBy(*KNOWN_HAND).agg(
        F.sort_array(F.collect_list(F.struct("player_id", "net", "put_in"))).alias("seats")
    )
    unknown = player_actions.where("player_id IS NULL AND bet_chip > 0").select(*KNOWN_HAND, F.lit(1).alias("unknown")).distinct()
    known = F.size(F.filter("seats", lambda s: s["put_in"] > 0))
    others = seats.join(unknown, list(KNOWN_HAND), "left").select(
        (known + F.coalesce("unknown", F.lit(0))).alias("bettors"), "seats", F.posexplode("seats").alias("at", "a")
    )
    pairs = others.select("bettors", "a", F.explode(F.slice("seats", F.col("at") + 2, F.size("seats"))).alias("b"))
    duel = (F.col("bettors") == 2) & (F.col("a.put_in") > 0) & (F.col("b.put_in") > 0)
    return (
        pairs.groupBy(F.col("a.player_id").alias("player_a"), F.col("b.player_id").alias("player_b"))
        .agg(
            F.count(F.lit(1)).alias("hands_together"),
            F.count_if(duel).alias("duels"),
            F.count_if(duel & (F.col("a.net") > 0)).alias("won_a"),
            F.sum(F.when(duel, F.col("a.net")).otherwise(0)).alias("net_a"),
            F.sum(F.when(duel, F.col("b.net")).otherwise(0)).alias("net_b"),
        )
        .where(F.col("hands_together") >= min_hands)
    )


def tournament_of_hands(hands: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each hand with the tournament that its recorder was in when it started.

    That is the latest tournament started by then (ties: the larger id), unless it
    had ended. Hands and tournaments are ordered together within a recorder's
    day; the latest start of earlier days comes from a small table of one row per
    day, so a busy recorder is spread over its days."""
    start = F.struct("at", "tournament_id", "ended_at")
    starts = tournaments.select(
        "recorder_id", event_time("started_ms").alias("at"), "tournament_id", event_time("ended_ms").alias("ended_at")
    ).select("recorder_id", "at", start.alias("_start"))
    played = hands.select("*", F.col("start_timestamp").alias("at"))
    line = played.unionByName(starts, allowMissingColumns=True).withColumn("_day", F.to_date("at"))

    days = line.groupBy("recorder_id", "_day").agg(F.max("_start").alias("_latest"))
    earlier = Window.partitionBy("recorder_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("recorder_id", "_day", F.max("_latest").over(earlier).alias("_before"))

    by_then = Window.partitionBy("recorder_id", "_day").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = line.withColumn("_here", F.max("_start").over(by_then)).where("hand_sequence IS NOT NULL")
    found = found.join(days, ["recorder_id", "_day"]).withColumn("_in", F.coalesce("_here", "_before"))
    running = F.col("_in.ended_at").isNull() | (F.col("_in.ended_at") > F.col("at"))
    return found.where(F.col("_in").isNotNull() & running).select(
        *hands.columns, F.col("_in.tournament_id").alias("tournament_id")
    )


def stack_trajectory(
    hands: DataFrame, player_actions: DataFrame, hand_events: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Each acting player's stack after every hand of a tournament, hands numbered from 1.

    The stack is the one recorded with the player's last action, plus the hand's reward."""
    played = tournament_of_hands(
        hands.where("game_type = 'TOURNAMENT'").select(*HAND_KEY, "hand_id", "start_timestamp", "end_timestamp"),
        tournaments,
    )
    stacks = player_actions.where(_is_player() & F.col("player_chip").isNotNull()).groupBy(*KNOWN_HAND, "player_id").agg(
        F.max_by("player_chip", F.struct(*STAGED_ORDER)).alias("recorded_stack")
    )
    rewards = _rewards(hand_events).groupBy(*KNOWN_HAND, "player_id").agg(F.sum("reward").alias("reward"))
    rows = stacks.join(rewards, [*KNOWN_HAND, "player_id"], "left").join(played, list(KNOWN_HAND))
    through = Window.partitionBy("tournament_id", "player_id").orderBy("hand_sequence")
    return rows.select(
        "tournament_id",
        "player_id",
        F.row_number().over(through).cast("long").alias("hand_number"),
        "hand_sequence",
        "hand_id",
        "end_timestamp",
        "recorded_stack",
        _or_zero("reward").alias("reward"),
        (F.col("recorded_stack") + _or_zero("reward")).alias("stack_after"),
    )
