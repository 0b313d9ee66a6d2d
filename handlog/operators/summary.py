"""Per-hand summary: showdown, participation and street reach.

Distinct players are counted by grouping by (hand_id, player_id) first and by
hand_id then; sets of streets are bit masks. All of it is keyed by hand_id, so
each table is shuffled once, or not at all where it is stored in buckets of
hand_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.schema import BET_OR_RAISE, VOLUNTARY


def _any(condition: Column) -> Column:
    return F.coalesce(F.max(condition), F.lit(False))


def _results_by_hand(hand_results: DataFrame) -> DataFrame:
    reward = F.col("reward_chip")
    per_player = hand_results.where(F.col("hand_id").isNotNull()).groupBy("hand_id", "player_id").agg(
        F.count_if(reward > 0).alias("_wins"),
        F.sum(reward).alias("_reward"),
        F.max("hand_ranking").alias("_ranking"),
    )
    listed = F.col("player_id").isNotNull()
    winners = F.sum("_wins")
    return per_player.groupBy("hand_id").agg(
        F.count_if(listed).alias("players_at_showdown"),
        winners.alias("winners_at_showdown"),
        winners.alias("winners_count"),
        F.coalesce(F.sum("_reward"), F.lit(0)).alias("total_profit"),
        F.max("_ranking").alias("winning_hand_strength"),
        F.sum("_reward").alias("final_pot"),
        F.count_if(listed & F.col("_reward").isNotNull()).alias("_rewarded_players"),
    )


def showdown_summary(hand_results: DataFrame) -> DataFrame:
    """Players in the result, winners (two equal counts), total reward, and the
    largest (worst) listed hand ranking, per hand_id."""
    return _results_by_hand(hand_results).select(
        "hand_id", "players_at_showdown", "winners_at_showdown", "winners_count", "total_profit",
        "winning_hand_strength",
    )


def final_pot(hand_results: DataFrame) -> DataFrame:
    """Sum of rewards per hand_id; NULL when every reward is NULL."""
    return (
        hand_results.where(F.col("hand_id").isNotNull())
        .groupBy("hand_id")
        .agg(F.sum("reward_chip").alias("final_pot"))
    )


def _actions_by_hand(player_actions: DataFrame, hands: DataFrame | None = None) -> DataFrame:
    """Participation and streets per hand_id. Without `hands`, checks in the big blind don't involve a player."""
    name, phase = F.col("action_name"), F.col("phase")
    involved = name.isin("BET", "RAISE", "CALL", "ALL_IN") | ((name == "CHECK") & (phase > 0))
    rows = player_actions
    if hands is not None:
        rows = rows.join(hands.select("hand_id", F.col("bb_seat").alias("_bb_seat")).distinct(), "hand_id", "left")
        involved = involved | ((name == "CHECK") & (phase == 0) & (F.col("seat_index") == F.col("_bb_seat")))
    # Streets are bits, so that sets of them are numbers.
    street = F.expr("shiftleft(1, phase)")
    per_player = rows.groupBy("hand_id", "player_id").agg(
        _any(involved).alias("_involved"),
        _any(name.isin("ALL_IN", "CALL")).alias("_called"),
        _any((phase == 0) & name.isin(*VOLUNTARY)).alias("_vpip"),
        _any((phase == 0) & name.isin(*BET_OR_RAISE)).alias("_pfr"),
        F.max("phase").alias("_last"),
        F.bit_or(street).alias("_streets"),
        F.bit_or(F.when(name.isin(*BET_OR_RAISE), street)).alias("_bet_streets"),
    )
    players = lambda flag: F.count_if(F.col("player_id").isNotNull() & F.col(flag))
    streets = lambda bits: F.coalesce(F.bit_count(F.bit_or(bits)), F.lit(0)).cast("long")
    return per_player.groupBy("hand_id").agg(
        players("_involved").alias("_involved"),
        _any(F.col("_called")).alias("_called"),
        players("_vpip").alias("vpip_players"),
        players("_pfr").alias("pfr_players"),
        F.max("_last").alias("last_phase"),
        streets("_streets").alias("total_phases"),
        streets("_bet_streets").alias("betting_phases"),
    )


def _active_players(actions: DataFrame, results: DataFrame) -> DataFrame:
    winner = F.when(F.col("winners_count") > 0, 1)
    rewards = results.select("hand_id", F.greatest("_rewarded_players", winner).alias("_rewarded"))
    floor = F.when(F.col("_called"), 2)
    return actions.join(rewards, "hand_id", "left").withColumn(
        "active_players", F.greatest("_involved", floor, "_rewarded").cast("long")
    )


def active_players(player_actions: DataFrame, hands: DataFrame, hand_results: DataFrame) -> DataFrame:
    """Players taking part in each hand: the greatest of the voluntary actors
    (big-blind preflop checks included), 2 for any call or all-in, 1 for a
    winner, and the number of rewarded result players."""
    return _active_players(
        _actions_by_hand(player_actions, hands), _results_by_hand(hand_results)
    ).select("hand_id", "active_players")


def preflop_participation(player_actions: DataFrame) -> DataFrame:
    """Distinct preflop players with BET/RAISE/CALL (vpip) and with BET/RAISE (pfr)."""
    return _actions_by_hand(player_actions).select("hand_id", "vpip_players", "pfr_players")


def hand_phase_summary(player_actions: DataFrame) -> DataFrame:
    """Last repaired phase with action, phases with action, and phases with a BET or RAISE."""
    return _actions_by_hand(player_actions).select("hand_id", "last_phase", "total_phases", "betting_phases")


HAND_SUMMARY_COLUMNS = [
    "recorder_id", "hand_sequence", "hand_id", "start_timestamp", "game_type", "button_seat",
    "sb_seat", "bb_seat", "bb", "community_cards", "community_cards_str", "final_pot",
    "active_players", "vpip_players", "pfr_players", "players_at_showdown", "winners_at_showdown",
    "winners_count", "last_phase", "total_phases", "betting_phases", "total_profit",
    "winning_hand_strength",
]


def hand_summary(hands: DataFrame, player_actions: DataFrame, hand_results: DataFrame) -> DataFrame:
    """The intermediate per-hand table: every hands row with its result and
    action figures matched on hand_id (NULL where a side has no row)."""
    results = _results_by_hand(hand_results)
    actions = _active_players(_actions_by_hand(player_actions, hands), results)
    return (
        hands.join(results, "hand_id", "left")
        .join(actions, "hand_id", "left")
        .select(*HAND_SUMMARY_COLUMNS)
    )


def stakes_summary(hand_summary: DataFrame) -> DataFrame:
    """Per (game_type, bb): hands, mean final pot, share of showdowns with two or
    more players, and mean active players."""
    return hand_summary.groupBy("game_type", "bb").agg(
        F.count(F.lit(1)).alias("hands"),
        F.avg("final_pot").cast("double").alias("avg_final_pot"),
        F.avg(F.when(F.col("players_at_showdown") >= 2, 1.0).otherwise(0.0)).alias("showdown_share"),
        F.avg("active_players").cast("double").alias("avg_active_players"),
    )
