"""Player statistics mart.

The per-player figures are counts of *distinct hands*. Counting distinct values
of 13 different conditions in one aggregate makes Spark expand every row 13
times, so the counts are computed in two levels instead: first one row per
(player, hand) holding 0/1 flags and per-hand sums, then plain sums per player.
Both levels aggregate map-side, so a player seen at many tables adds partial
sums rather than a hot partition.

``ratio(n, d)`` is 0 when d = 0, else the lesser of 1 and n / d rounded half up
to 4 places (exact integer rounding, see ``handlog.functions.ratios``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.functions.ratios import capped_ratio, rounded_quotient

MIN_HANDS = 10
STAT_INPUT_COLUMNS = [
    "hand_id", "player_id", "phase_name", "is_vpip", "is_pfr", "is_3bet", "cbet_flop",
    "aggressive_actions", "passive_actions", "has_hole_cards", "went_to_showdown",
    "won_at_showdown", "net_profit", "total_invested",
]
PLAYER_STATS_COLUMNS = [
    "player_id", "total_hands", "vpip_hands", "vpip_ratio", "pfr_hands", "pfr_ratio",
    "threeBet_hands", "threeBet_ratio", "flopCB_hands", "flopCB_ratio", "aggression_factor",
    "aggression_frequency", "went_to_showdown_ratio", "won_when_saw_flop_ratio",
    "won_at_showdown_ratio", "flop_seen_ratio", "turn_seen_ratio", "river_seen_ratio",
    "won_after_flop_ratio", "won_after_turn_ratio", "won_after_river_ratio", "total_profit",
    "total_invested", "avg_profit_per_hand", "roi",
]


def player_stat_inputs(player_streets: DataFrame, player_hands: DataFrame, hands: DataFrame) -> DataFrame:
    """Street rows of known hands, left-joined to the player's results of
    tournament hands. Ring-game hands keep their street rows but no result."""
    known = hands.where(F.col("hand_id").isNotNull()).select("hand_id").distinct()
    tournament = (
        hands.where((F.col("game_type") == "TOURNAMENT") & F.col("hand_id").isNotNull())
        .select("hand_id")
        .distinct()
    )
    streets = player_streets.join(known, "hand_id", "left_semi")
    results = player_hands.join(tournament, "hand_id", "left_semi").select(
        "hand_id",
        "player_id",
        F.when(F.size("hole_cards") == 0, 0).otherwise(1).alias("has_hole_cards"),
        "went_to_showdown",
        "won_at_showdown",
        F.coalesce(F.col("net_profit"), F.lit(0)).cast("long").alias("net_profit"),
        F.coalesce(F.col("total_invested"), F.lit(0)).cast("long").alias("total_invested"),
    )
    return streets.join(results, ["hand_id", "player_id"], "left").select(*STAT_INPUT_COLUMNS)


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


def _per_hand(inputs: DataFrame) -> DataFrame:
    """Level one: one row per (player, hand) with 0/1 flags and sums."""
    shown = F.col("has_hole_cards") == 1
    street = F.col("phase_name")
    won = F.col("won_at_showdown") == 1
    has_result = F.col("has_hole_cards").isNotNull()
    aggs = [
        _flag(F.col("is_vpip") == 1).alias("vpip"),
        _flag(F.col("is_pfr") == 1).alias("pfr"),
        _flag(F.col("is_3bet") == 1).alias("three_bet"),
        _flag(F.col("cbet_flop") == 1).alias("cbet"),
        _flag(shown & (F.col("went_to_showdown") == 1)).alias("showdown"),
        _flag(shown & won).alias("win"),
        F.sum(F.when(shown, F.col("aggressive_actions")).otherwise(0)).alias("a"),
        F.sum(F.when(shown, F.col("passive_actions")).otherwise(0)).alias("p"),
        F.sum(F.coalesce(F.col("net_profit"), F.lit(0))).alias("profit"),
        F.sum(F.coalesce(F.col("total_invested"), F.lit(0))).alias("invested"),
        F.count_if(has_result).alias("result_rows"),
        F.sum(F.when(has_result, F.col("net_profit"))).alias("result_profit"),
    ]
    for name in ("FLOP", "TURN", "RIVER"):
        low = name.lower()
        aggs.append(_flag(shown & (street == name)).alias(f"{low}s"))
        aggs.append(_flag(shown & (street == name) & won).alias(f"{low}_wins"))
    return inputs.where(F.col("hand_id").isNotNull()).groupBy("player_id", "hand_id").agg(*aggs)


def _per_player(inputs: DataFrame) -> DataFrame:
    """Level two: sums of the per-hand flags per player."""
    per_hand = _per_hand(inputs)
    sums = [
        F.sum(c).cast("long").alias(c)
        for c in (
            "vpip", "pfr", "three_bet", "cbet", "showdown", "win", "a", "p", "profit", "invested",
            "result_rows", "result_profit", "flops", "turns", "rivers", "flop_wins", "turn_wins",
            "river_wins",
        )
    ]
    return per_hand.groupBy("player_id").agg(F.count(F.lit(1)).alias("total_hands"), *sums)


def _stat_columns() -> dict[str, Column]:
    c = F.col
    return {
        "player_id": c("player_id"),
        "total_hands": c("total_hands"),
        "vpip_hands": c("vpip"),
        "vpip_ratio": capped_ratio("vpip", "total_hands"),
        "pfr_hands": c("pfr"),
        "pfr_ratio": capped_ratio("pfr", "total_hands"),
        "threeBet_hands": c("three_bet"),
        "threeBet_ratio": capped_ratio("three_bet", "total_hands"),
        "flopCB_hands": c("cbet"),
        "flopCB_ratio": capped_ratio("cbet", "flops"),
        "aggression_factor": F.when(c("p") == 0, F.lit(0.0)).otherwise(rounded_quotient("a", "p")),
        "aggression_frequency": capped_ratio("a", c("a") + c("p")),
        "went_to_showdown_ratio": capped_ratio("showdown", "flops"),
        "won_when_saw_flop_ratio": capped_ratio("flop_wins", "flops"),
        "won_at_showdown_ratio": capped_ratio("win", "showdown"),
        "flop_seen_ratio": capped_ratio("flops", "total_hands"),
        "turn_seen_ratio": capped_ratio("turns", "flops"),
        "river_seen_ratio": capped_ratio("rivers", "turns"),
        "won_after_flop_ratio": capped_ratio("flop_wins", "flops"),
        "won_after_turn_ratio": capped_ratio("turn_wins", "turns"),
        "won_after_river_ratio": capped_ratio("river_wins", "rivers"),
        "total_profit": c("profit"),
        "total_invested": c("invested"),
        "avg_profit_per_hand": F.when(c("result_rows") == 0, F.lit(0.0)).otherwise(
            F.round(c("result_profit") / c("result_rows"), 6)
        ),
        "roi": F.when(c("invested") == 0, F.lit(0.0)).otherwise(rounded_quotient("profit", "invested")),
    }


def _select(per_player: DataFrame, names: list[str]) -> DataFrame:
    cols = _stat_columns()
    return per_player.select(*[cols[n].alias(n) for n in names])


def player_stats(inputs: DataFrame, min_hands: int = MIN_HANDS) -> DataFrame:
    """The mart: every statistic for players with at least ``min_hands`` hands."""
    return _select(_per_player(inputs).where(F.col("total_hands") >= min_hands), PLAYER_STATS_COLUMNS)


def preflop_rates(inputs: DataFrame) -> DataFrame:
    return _select(
        _per_player(inputs),
        ["player_id", "total_hands", "vpip_hands", "vpip_ratio", "pfr_hands", "pfr_ratio",
         "threeBet_hands", "threeBet_ratio"],
    )


def cbet_rate(inputs: DataFrame) -> DataFrame:
    return _select(_per_player(inputs), ["player_id", "flopCB_hands", "flopCB_ratio"])


def aggression_rates(inputs: DataFrame) -> DataFrame:
    return _select(_per_player(inputs), ["player_id", "aggression_factor", "aggression_frequency"])


def showdown_rates(inputs: DataFrame) -> DataFrame:
    return _select(
        _per_player(inputs),
        ["player_id", "went_to_showdown_ratio", "won_when_saw_flop_ratio", "won_at_showdown_ratio"],
    )


def street_funnel(inputs: DataFrame) -> DataFrame:
    return _select(_per_player(inputs), ["player_id", "flop_seen_ratio", "turn_seen_ratio", "river_seen_ratio"])


def street_win_rates(inputs: DataFrame) -> DataFrame:
    return _select(
        _per_player(inputs),
        ["player_id", "won_after_flop_ratio", "won_after_turn_ratio", "won_after_river_ratio"],
    )


def profitability(inputs: DataFrame) -> DataFrame:
    """Sums over street rows, so a hand's result counts once per street played."""
    return _select(
        _per_player(inputs), ["player_id", "total_profit", "total_invested", "avg_profit_per_hand", "roi"]
    )


def profitability_per_hand(inputs: DataFrame) -> DataFrame:
    """Like ``profitability``, but each (player, hand) result counts once.

    Each street row of a pair carries all of the pair's results, so summing
    within one street row group gives the pair's total exactly once."""
    per_street = inputs.where(F.col("hand_id").isNotNull()).groupBy("player_id", "hand_id", "phase_name").agg(
        F.sum(F.coalesce(F.col("net_profit"), F.lit(0))).alias("profit"),
        F.sum(F.coalesce(F.col("total_invested"), F.lit(0))).alias("invested"),
        F.count("has_hole_cards").alias("results"),
    )
    per_hand = per_street.groupBy("player_id", "hand_id").agg(
        F.max("profit").alias("profit"), F.max("invested").alias("invested"), F.max("results").alias("results")
    )
    per_player = per_hand.groupBy("player_id").agg(
        F.sum("profit").cast("long").alias("profit"),
        F.sum("invested").cast("long").alias("invested"),
        F.count_if(F.col("results") > 0).alias("result_rows"),
        F.sum(F.when(F.col("results") > 0, F.col("profit"))).alias("result_profit"),
    )
    return _select(per_player, ["player_id", "total_profit", "total_invested", "avg_profit_per_hand", "roi"])


def hero_stats(recorders: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Each recorder's own player's statistics (recorders without a mart row are left out)."""
    return recorders.join(
        player_stats.withColumnRenamed("player_id", "hero_user_id"), "hero_user_id"
    ).select(
        "recorder_id", "hero_user_id", "total_hands", "vpip_ratio", "pfr_ratio", "threeBet_ratio",
        "aggression_factor", "went_to_showdown_ratio", "total_profit", "roi",
    )


def _position_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg("is_vpip").cast("double").alias("vpip_rate"),
        F.avg("is_pfr").cast("double").alias("pfr_rate"),
        F.avg("won_at_showdown").cast("double").alias("showdown_win_rate"),
        F.sum("net_profit").cast("long").alias("total_profit"),
    ]


def position_stats(player_hands: DataFrame) -> DataFrame:
    """Per table position (NULL included): rows, VPIP, PFR and showdown-win rates, total reward."""
    return player_hands.groupBy("position").agg(*_position_measures())


def player_positions_stats(player_hands: DataFrame) -> DataFrame:
    """The measures of position_stats for each player and position, whatever the number of hands."""
    return player_hands.groupBy("player_id", "position").agg(*_position_measures())
