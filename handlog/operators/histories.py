"""What players did over time: their sittings, what was known of them before a hand, and how they time their actions.

A player's rows are ordered within each of their days, and a table of one row per
player and day carries totals from day to day, so a player with very many hands
is spread over their days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handlog.functions.ratios import capped_ratio
from handlog.operators.chips import NO_PLAYER, net_chips
from handlog.plans.staging import stored_by
from handlog.schema import AGGRESSIVE, HAND_KEY, KNOWN_HAND, PASSIVE, STAGED_ORDER

PAUSE_MINUTES = 30
DAY = ["player_id", "_day"]


def _earlier_days(rows: DataFrame, **totals: Column) -> DataFrame:
    """The rows with each of these totals over the player's earlier days."""
    days = rows.groupBy(*DAY).agg(*[total.alias(name) for name, total in totals.items()])
    before = Window.partitionBy("player_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    merge = {name: F.max if name.startswith("last") else F.sum for name in totals}
    return rows.join(days.select(*DAY, *[merge[name](name).over(before).alias(name) for name in totals]), DAY)


def player_sessions(
    hands: DataFrame, player_actions: DataFrame, hand_events: DataFrame, pause_minutes: int = PAUSE_MINUTES
) -> DataFrame:
    """Each player's sittings in time order, with their length, result and worst downswing in big blinds.

    A hand opens a new sitting if it starts more than ``pause_minutes`` after the end of
    all hands that the player started before; tables played at once share a sitting. A
    downswing is the fall of the running result from an earlier high, with 0 as the first."""
    end = F.coalesce("end_timestamp", "start_timestamp").alias("ended_at")
    times = hands.select(*KNOWN_HAND, F.col("start_timestamp").alias("started_at"), end)
    played = (
        net_chips(hands, player_actions, hand_events)
        .join(times, list(KNOWN_HAND))
        .select("player_id", *HAND_KEY, "started_at", "ended_at", "net", (F.col("net") / F.col("bb")).alias("net_bb"))
        .withColumn("_day", F.to_date("started_at"))
    )
    in_day = Window.partitionBy(*DAY).orderBy("started_at", *HAND_KEY)
    last = F.greatest(F.max("ended_at").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), "last_end")
    rested = F.col("started_at") > F.col("_last") + F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    opened = _earlier_days(played, last_end=F.max("ended_at")).withColumn("_last", last)
    opened = opened.withColumn("opens", F.coalesce(rested, F.lit(True)).cast("long")).drop("_last", "last_end")
    opened = stored_by(opened, "sittings", *DAY, dealt=True)

    numbered = _earlier_days(opened, opened=F.sum("opens")).withColumn(
        "session_number", F.coalesce("opened", F.lit(0)) + F.sum("opens").over(in_day)
    )
    # First the part of a sitting that lies in one day, then its parts in order.
    sitting = ["player_id", "session_number"]
    part = Window.partitionBy(*sitting, "_day").orderBy("started_at", *HAND_KEY)
    running = numbered.withColumn("run", F.sum("net_bb").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    high = F.greatest(F.max("run").over(part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    parts = running.withColumn("drop", high - F.col("run")).groupBy(*sitting, "_day").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count(F.lit(1)).alias("hands"),
        F.sum("net").alias("net_chips"),
        F.sum("net_bb").alias("net_bb"),
        F.greatest(F.max("run"), F.lit(0.0)).alias("high"),
        F.min("run").alias("low"),
        F.max("drop").alias("drop"),
    )
    before = Window.partitionBy(*sitting).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("so_far", F.coalesce(F.sum("net_bb").over(before), F.lit(0.0)))
    parts = parts.withColumn("drop", F.greatest("drop", F.max(F.col("so_far") + F.col("high")).over(before) - F.col("so_far") - F.col("low")))
    return parts.groupBy(*sitting).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("hands").alias("hands"),
        F.sum("net_chips").alias("net_chips"),
        F.round(F.sum("net_bb"), 6).alias("net_bb"),
        F.round(F.greatest(F.max("drop"), F.lit(0.0)), 6).alias("max_drop_bb"),
    )


def stats_before_hand(hands: DataFrame, player_actions: DataFrame) -> DataFrame:
    """Per hand and seated player: how often they had entered, raised and re-raised preflop in hands that had ended by then."""
    name, preflop = F.col("action_name"), F.col("phase") == 0
    flag = lambda condition: F.coalesce(F.max(condition.cast("long")), F.lit(0))
    acted = player_actions.where(F.col("player_id") != NO_PLAYER).groupBy(*KNOWN_HAND, "player_id").agg(
        F.lit(1).cast("long").alias("played"),
        flag(preflop & name.isin(*AGGRESSIVE, *PASSIVE)).alias("vpip"),
        flag(preflop & name.isin(*AGGRESSIVE)).alias("pfr"),
        flag(preflop & name.isin("RAISE", "ALL_IN") & (F.col("action_order") > 1)).alias("three_bet"),
    )
    counts = ["played", "vpip", "pfr", "three_bet"]
    ends = hands.where("end_timestamp IS NOT NULL").select(*KNOWN_HAND, F.col("end_timestamp").alias("at"))
    past = acted.join(ends, list(KNOWN_HAND)).select("player_id", "at", *counts)
    seats = F.array_distinct(F.filter("seat_user_ids", lambda p: p != NO_PLAYER))
    asked = hands.select(*HAND_KEY, "hand_id", F.col("start_timestamp").alias("at"), F.explode(seats).alias("player_id"))
    line = asked.unionByName(past, allowMissingColumns=True).withColumn("_day", F.to_date("at"))
    line = _earlier_days(line, **{f"{c}_before": F.sum(c) for c in counts})
    moment = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', at)")
    by_then = Window.partitionBy(*DAY).orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    total = {c: F.coalesce(F.sum(c).over(by_then), F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in counts}
    known = line.select(*HAND_KEY, "player_id", "hand_id", *[total[c].alias(c) for c in counts]).where("hand_sequence IS NOT NULL")
    return known.select(
        *HAND_KEY,
        "player_id",
        "hand_id",
        F.col("played").alias("hands_before"),
        capped_ratio("vpip", "played").alias("vpip_ratio"),
        capped_ratio("pfr", "played").alias("pfr_ratio"),
        capped_ratio("three_bet", "played").alias("threeBet_ratio"),
    )


def bot_signals(player_actions: DataFrame, hand_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per player: how evenly they time their actions, the hours of the day they play in, and their longest sitting.

    Programs act at an even pace, at all hours and without rest."""
    in_hand = Window.partitionBy(*KNOWN_HAND).orderBy(*STAGED_ORDER)
    waited = F.expr("timestampdiff(MILLISECOND, _previous, event_timestamp)")
    events = hand_events.select(*KNOWN_HAND, *STAGED_ORDER).withColumn("_previous", F.lag("event_timestamp").over(in_hand))
    think = events.select(*KNOWN_HAND, "source_file", "file_pos", waited.alias("think_ms"))
    actions = player_actions.where(F.col("player_id") != NO_PLAYER).join(think, [*KNOWN_HAND, "source_file", "file_pos"])
    # Think times of valid hands have an upper bound, so a player's distinct ones stay few.
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY think_ms)").cast("long")
    hour = F.expr("shiftleft(1, hour(event_timestamp))")
    paced = actions.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("actions"),
        share(0.5).alias("median_ms"),
        (share(0.9) - share(0.1)).alias("spread_ms"),
        F.bit_count(F.bit_or(hour)).cast("int").alias("active_hours"),
    )
    length = F.expr("timestampdiff(SECOND, started_at, ended_at)")
    longest = sessions.groupBy("player_id").agg(F.max(length).alias("longest_session_s"))
    return paced.join(longest, "player_id", "left")


#: Statistics in which players are compared.
COMPARED = (
    "vpip_ratio", "pfr_ratio", "threeBet_ratio", "flopCB_ratio", "aggression_frequency", "went_to_showdown_ratio",
    "won_at_showdown_ratio",
)


def hero_leaks(recorders: DataFrame, player_stats: DataFrame, win_rates: DataFrame) -> DataFrame:
    """Each recorder's own player beside the middle half of the winning players, statistic by statistic."""
    values = F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value")) for s in COMPARED])).alias("v")
    stats = player_stats.select("player_id", values).select("player_id", "v.*")
    winners = win_rates.groupBy("player_id").agg(F.sum("net_chips").alias("net")).where("net > 0").select("player_id")
    # Ratios have four places, so their distinct values stay few.
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY value)")
    middle = stats.join(winners, "player_id", "left_semi").groupBy("stat").agg(
        share(0.25).alias("winners_low"), share(0.75).alias("winners_high")
    )
    heroes = recorders.select("recorder_id", "hero_user_id").join(stats.withColumnRenamed("player_id", "hero_user_id"), "hero_user_id")
    verdict = F.when(F.col("value") < F.col("winners_low"), "LOW").when(F.col("value") > F.col("winners_high"), "HIGH")
    return heroes.join(middle, "stat", "left").select(
        "recorder_id", "hero_user_id", "stat", F.col("value").alias("hero_value"), "winners_low", "winners_high",
        F.when(F.col("winners_low").isNotNull(), F.coalesce(verdict, F.lit("OK"))).alias("verdict"),
    )
