"""Per-player tables: by street (player_streets) and by hand (player_hands).

Street rows come from a single aggregate by (hand_id, player_id) that builds
one struct per street and unpacks the streets that saw action, so the flop
continuation-bet test can read the same player's preflop actions without a
second pass.

Hand features need the previous action of the hand and each player's preflop
raiser status, which are windows. These are partitioned by hand_id alone, and every
aggregate and join after that is keyed by hand_id plus other columns, so actions
are shuffled once, or not at all where they are stored in buckets of hand_id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handlog.functions.cards import (
    starting_hand_category,
    starting_hand_notation,
    starting_hand_type,
)
from handlog.functions.codes import phase_name
from handlog.operators.results import outcome_columns
from handlog.schema import AGGRESSIVE, BET_OR_RAISE, HAND_KEY, PASSIVE, SEATS, VOLUNTARY

STREET_GROUPS = ("PREFLOP", "FLOP", "TURN", "RIVER", None)
PLAYER_STREET_COLUMNS = [
    "hand_id", "player_id", "phase_name", "is_vpip", "is_pfr", "is_3bet", "aggressive_actions",
    "passive_actions", "cbet_flop",
]
PLAYER_KEY = ["hand_id", "player_id"]


def _any(cond: Column) -> Column:
    return F.coalesce(F.max(F.when(cond, 1)), F.lit(0))


def _street_struct(street: str | None) -> Column:
    on = F.col("phase_name").isNull() if street is None else F.col("phase_name") == street
    name = F.col("action_name")
    aggressive = name.isin(*AGGRESSIVE)
    zero = F.lit(0)
    if street == "PREFLOP":
        vpip = _any(on & (aggressive | name.isin(*PASSIVE)))
        pfr = _any(on & aggressive)
        three_bet = _any(on & name.isin("RAISE", "ALL_IN") & (F.col("action_order") > 1))
    else:
        vpip = pfr = three_bet = zero
    if street == "FLOP":
        # The player's last named preflop action, encoded as order * 2 + aggressive
        # so that a plain max (a fixed-width hash-aggregate buffer) finds it.
        last_preflop = F.max(
            F.when(
                (F.col("phase_name") == "PREFLOP") & name.isNotNull(),
                F.col("action_order").cast("long") * 2 + aggressive.cast("long"),
            )
        )
        cbet = F.when((_any(on & aggressive) == 1) & (last_preflop % 2 == 1), 1).otherwise(0)
    else:
        cbet = zero
    return F.struct(
        F.lit(street).cast("string").alias("phase_name"),
        F.count_if(on).alias("rows"),
        vpip.alias("is_vpip"),
        pfr.alias("is_pfr"),
        three_bet.alias("is_3bet"),
        F.count_if(on & aggressive).alias("aggressive_actions"),
        F.count_if(on & name.isin(*PASSIVE)).alias("passive_actions"),
        cbet.alias("cbet_flop"),
    )


def player_streets(player_actions: DataFrame) -> DataFrame:
    """The intermediate per-(hand_id, player_id, street) table.

    PREFLOP rows carry VPIP (a call or aggressive action, all-in included),
    PFR (aggressive) and 3-bet (a RAISE or ALL_IN that is not the street's
    first action); FLOP rows carry the continuation bet: flop aggression by a
    player whose own last named preflop action was aggressive. Other streets
    get 0 flags. NULL keys form their own groups.
    """
    rows = player_actions.select(
        "hand_id", "player_id", phase_name("phase").alias("phase_name"), "action_name", "action_order"
    )
    streets = rows.groupBy(*PLAYER_KEY).agg(
        F.array(*[_street_struct(s) for s in STREET_GROUPS]).alias("_streets")
    )
    return (
        streets.select(*PLAYER_KEY, F.inline(F.filter("_streets", lambda s: s["rows"] > 0)))
        .select(*PLAYER_STREET_COLUMNS)
        .withColumn("aggressive_actions", F.col("aggressive_actions").cast("long"))
        .withColumn("passive_actions", F.col("passive_actions").cast("long"))
    )


def street_preflop_flags(player_actions: DataFrame) -> DataFrame:
    return player_streets(player_actions).select(
        *PLAYER_KEY, "phase_name", "is_vpip", "is_pfr", "is_3bet"
    )


def street_cbet(player_actions: DataFrame) -> DataFrame:
    return player_streets(player_actions).select(*PLAYER_KEY, "phase_name", "cbet_flop")


def _annotated_actions(player_actions: DataFrame) -> DataFrame:
    """Actions with the previous action of the hand (by per-street number, then
    phase) and whether it was a BET or RAISE by a player who bet or raised preflop
    in that hand_id.

    Everything is taken from one window by hand_id; hands that share an id lie one
    after the other in it."""
    name = F.col("action_name")
    by_id = Window.partitionBy("hand_id").orderBy(*HAND_KEY, "action_order", "phase")
    everything = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    raiser = F.when((F.col("phase") == 0) & name.isin(*BET_OR_RAISE), F.col("player_id"))
    previous = F.lag(F.struct(*HAND_KEY, "action_name", "player_id")).over(by_id)
    same_hand = reduce(lambda a, b: a & b, [F.col("_previous")[k] == F.col(k) for k in HAND_KEY])
    return (
        player_actions.withColumns({"_previous": previous, "_raisers": F.collect_set(raiser).over(everything)})
        .withColumn("_previous", F.when(same_hand, F.col("_previous")))
        .withColumn("prev_action_name", F.col("_previous.action_name"))
        .withColumn(
            "_prev_raiser_bet",
            F.col("prev_action_name").isin(*BET_OR_RAISE) & F.array_contains("_raisers", F.col("_previous.player_id")),
        )
    )


def _hand_feature_aggregates() -> list[Column]:
    name, phase = F.col("action_name"), F.col("phase")
    aggressive = F.count_if(name.isin(*AGGRESSIVE))
    calls = F.count_if(name.isin(*PASSIVE))
    starting = F.min("player_chip")
    bb = F.max("bb")
    return [
        _any((phase == 0) & name.isin(*VOLUNTARY)).alias("is_vpip"),
        _any((phase == 0) & name.isin(*BET_OR_RAISE)).alias("is_pfr"),
        _any((phase == 0) & (name == "RAISE") & (F.col("prev_action_name") == "RAISE")).alias("is_3bet"),
        (_any((phase == 1) & name.isin(*BET_OR_RAISE)) * _any((phase == 0) & name.isin(*BET_OR_RAISE))).alias(
            "cbet_flop"
        ),
        _any((name == "FOLD") & F.coalesce(F.col("_prev_raiser_bet"), F.lit(False))).alias("fold_to_cbet"),
        starting.alias("starting_stack"),
        F.max("player_chip").alias("final_stack"),
        F.sum("bet_chip").alias("total_invested"),
        F.avg("bet_chip").cast("double").alias("pressure_index"),
        F.when(calls == 0, aggressive.cast("double")).otherwise(aggressive / calls).alias("aggression_factor"),
        F.when(bb > 0, starting / bb).alias("m_ratio"),
        starting.alias("effective_stack"),
    ]


def player_hand_features(player_actions: DataFrame) -> DataFrame:
    """Per (hand_id, player_id): preflop flags, flop c-bet, fold to c-bet, stacks
    and aggression.

    Stacks are recorded after each action, so starting_stack (the minimum) and
    final_stack (the maximum) are named for what the source reports, not for
    their order in time; effective_stack ignores opponents; pressure_index is
    the mean bet. ALL_IN is neither voluntary nor a raise here, but counts as
    aggression."""
    return _annotated_actions(player_actions).groupBy(*PLAYER_KEY).agg(*_hand_feature_aggregates())


def hand_preflop_flags(player_actions: DataFrame) -> DataFrame:
    return player_hand_features(player_actions).select(*PLAYER_KEY, "is_vpip", "is_pfr", "is_3bet")


def hand_cbet(player_actions: DataFrame) -> DataFrame:
    return player_hand_features(player_actions).select(*PLAYER_KEY, "cbet_flop")


def fold_to_cbet(player_actions: DataFrame) -> DataFrame:
    return player_hand_features(player_actions).select(*PLAYER_KEY, "fold_to_cbet")


def stack_metrics(player_actions: DataFrame) -> DataFrame:
    return player_hand_features(player_actions).select(
        *PLAYER_KEY, "starting_stack", "final_stack", "total_invested", "pressure_index"
    )


def hand_aggression(player_actions: DataFrame) -> DataFrame:
    return player_hand_features(player_actions).select(*PLAYER_KEY, "aggression_factor")


def stack_depth(player_actions: DataFrame) -> DataFrame:
    return player_hand_features(player_actions).select(*PLAYER_KEY, "m_ratio", "effective_stack")


def position_name(seat: Column, button: Column, sb: Column, bb: Column) -> Column:
    """BTN, SB or BB by seat; else UTG, HJ, CO at 3, 4, 5 seats after the button."""
    offset = (seat + SEATS - button) % SEATS
    return (
        F.when(seat == button, "BTN")
        .when(seat == sb, "SB")
        .when(seat == bb, "BB")
        .when(offset == 3, "UTG")
        .when(offset == 4, "HJ")
        .when(offset == 5, "CO")
    )


def table_position(player_actions: DataFrame, hands: DataFrame) -> DataFrame:
    """Position of each distinct (hand_id, player_id, seat_index) of a known hand.

    Of several hands with one hand_id, the seats are those of the hand the player
    acted in, and of the earliest if they acted in more than one."""
    key = F.struct(*HAND_KEY)
    seats = hands.groupBy("hand_id").agg(
        F.sort_array(F.collect_list(F.struct("start_timestamp", key.alias("key"), "button_seat", "sb_seat", "bb_seat"))).alias("_hands")
    )
    acted = F.min(F.struct("event_timestamp", key.alias("key")))["key"].alias("_acted")
    acting = player_actions.groupBy("hand_id", "player_id", "seat_index").agg(acted)
    own = F.filter("_hands", lambda h: h["key"] == F.col("_acted"))
    return acting.join(seats, "hand_id").withColumn("s", F.coalesce(F.get(own, F.lit(0)), F.col("_hands")[0])).select(
        "hand_id",
        "player_id",
        "seat_index",
        position_name(
            F.col("seat_index"), F.col("s.button_seat"), F.col("s.sb_seat"), F.col("s.bb_seat")
        ).alias("position"),
    )


PLAYER_HAND_COLUMNS = [
    "hand_id", "player_id", "seat_index", "position", "hole_cards", "hole_cards_str", "hand_str",
    "hand_type", "hand_category", "hand_ranking", "starting_stack", "final_stack", "total_invested",
    "m_ratio", "effective_stack", "is_vpip", "is_pfr", "is_3bet", "cbet_flop", "fold_to_cbet",
    "went_to_showdown", "won_at_showdown", "net_profit", "aggression_factor", "pressure_index",
]


def player_hands(hands: DataFrame, player_actions: DataFrame, hand_results: DataFrame) -> DataFrame:
    """The intermediate per-(hand, player) table, for players who both acted and
    appear in the results of that hand_id: one row per position row and
    result row pair."""
    results = hand_results.where(F.col("hand_id").isNotNull() & F.col("player_id").isNotNull()).select(
        *PLAYER_KEY,
        "hole_cards",
        "hole_cards_str",
        starting_hand_notation("hole_cards").alias("hand_str"),
        starting_hand_type("hole_cards").alias("hand_type"),
        starting_hand_category("hole_cards").alias("hand_category"),
        "hand_ranking",
        *outcome_columns(),
    )
    positions = table_position(player_actions, hands)
    features = player_hand_features(player_actions)
    return (
        positions.join(results, PLAYER_KEY)
        .join(features, PLAYER_KEY)
        .select(*PLAYER_HAND_COLUMNS)
    )
