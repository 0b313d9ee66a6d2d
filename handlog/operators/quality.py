"""Declarative data-quality checks.

Each ``check_*`` function returns the violating rows of one rule; a rule passes
when it returns none. ``quality_report`` evaluates the whole rule catalogue:
row rules of one table run as a single aggregate pass (one ``count_if`` per
rule), and key rules (unique, relationship) run as one small aggregate or
anti-join each. The per-rule counts are stacked into one table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


# Row-level conditions that *fail* a rule. NULL handling follows each rule kind.
def not_null_fails(col: str) -> Column:
    return F.col(col).isNull()


def accepted_values_fails(col: str, values: Sequence) -> Column:
    """A non-NULL value outside the list; NULL passes, and a NULL in the list is ignored."""
    kept = [v for v in values if v is not None]
    return F.col(col).isNotNull() & ~F.col(col).isin(*kept)


def accepted_range_fails(col: str, low, high) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).between(low, high)


def expression_fails(predicate: str) -> Column:
    """The predicate is false; an unknown (NULL) predicate passes."""
    return F.coalesce(~F.expr(predicate), F.lit(False))


def positive_fails(col: str) -> Column:
    return F.coalesce(F.col(col) <= 0, F.lit(True))


def non_negative_fails(col: str) -> Column:
    return F.coalesce(F.col(col) < 0, F.lit(True))


def _scoped(df: DataFrame, where: str | None) -> DataFrame:
    return df if where is None else df.where(F.coalesce(F.expr(where), F.lit(False)))


def check_not_null(df: DataFrame, col: str, where: str | None = None) -> DataFrame:
    return _scoped(df, where).where(not_null_fails(col))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their number of occurrences."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key tuples that occur more than once (NULL members group like any value)."""
    return (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence, where: str | None = None) -> DataFrame:
    return _scoped(df, where).where(accepted_values_fails(col, values))


def check_accepted_range(df: DataFrame, col: str, low, high, where: str | None = None) -> DataFrame:
    return _scoped(df, where).where(accepted_range_fails(col, low, high))


def check_expression(df: DataFrame, predicate: str, where: str | None = None) -> DataFrame:
    return _scoped(df, where).where(expression_fails(predicate))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL value is missing from the parent column."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (
        child.where(F.col(col).isNotNull())
        .join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    )


def check_positive(df: DataFrame, col: str, where: str | None = None) -> DataFrame:
    """Rows that are zero, negative or NULL."""
    return _scoped(df, where).where(positive_fails(col))


def check_non_negative(df: DataFrame, col: str, where: str | None = None) -> DataFrame:
    """Rows that are negative or NULL."""
    return _scoped(df, where).where(non_negative_fails(col))


def check_scoped(df: DataFrame, check, where: str, **kwargs) -> DataFrame:
    """Any row check, applied only to the rows matching ``where``."""
    return check(_scoped(df, where), **kwargs)


@dataclass(frozen=True)
class Rule:
    """One declared rule: ``kind`` is one of not_null, unique, unique_combination,
    accepted_values, accepted_range, expression, relationship, positive or
    non_negative. ``arg`` holds the list, range, predicate or parent (table, column);
    ``on`` is the column evaluated when it differs from the reported name."""

    table: str
    column: str
    kind: str
    arg: object = None
    where: str | None = None
    on: str | None = None

    @property
    def target(self) -> str:
        return self.on or self.column


_SEAT_CODES = (0, 1, 2, 3, 4, 5)


def _rules(table: str, spec: Sequence[tuple]) -> list[Rule]:
    out = []
    for item in spec:
        cols, kinds = item[0], item[1]
        extra = item[2] if len(item) > 2 else {}
        for col in cols:
            for kind in kinds:
                if isinstance(kind, tuple):
                    out.append(Rule(table, col, kind[0], kind[1], **extra))
                else:
                    out.append(Rule(table, col, kind, **extra))
    return out


def _between(col: str, low, high) -> tuple:
    return ("expression", f"{col} BETWEEN {low} AND {high}")


# The declared rules of the source and of the nine derived tables.
SOURCE_RULES = (
    _rules("hand_log", [
        (["timestamp", "ApiTypeId"], ["not_null"]),
        (["HandId", "Results"], ["not_null"], {"where": "ApiTypeId = 306"}),
        (["Phase"], [("accepted_values", (0, 1, 2, 3))], {"where": "ApiTypeId IN (303, 304, 305)", "on": "Progress.Phase"}),
        (["ActionType", "SeatIndex"], [("accepted_values", _SEAT_CODES)], {"where": "ApiTypeId = 304"}),
        (["NextActionSeat"], [("accepted_values", (-2, -1, 0, 1, 2, 3, 4, 5))], {"where": "ApiTypeId IN (302, 304)", "on": "Progress.NextActionSeat"}),
        (["Pot"], ["non_negative"], {"where": "ApiTypeId = 304", "on": "Progress.Pot"}),
        (["Chip"], ["non_negative"], {"where": "ApiTypeId = 304 AND ActionType NOT IN (2)"}),
        (["BetChip"], ["non_negative"], {"where": "ApiTypeId = 304 AND ActionType IN (1, 3, 4, 5)"}),
    ])
    + [Rule("hand_log", "event_timestamp", "not_null", on="timestamp")]
    + [
        Rule("hand_log", c, "accepted_values", _SEAT_CODES, where="ApiTypeId = 303", on=f"Game.{c}")
        for c in ("ButtonSeat", "SmallBlindSeat", "BigBlindSeat")
    ]
    + [
        Rule("hand_log", c, "non_negative", where="ApiTypeId = 303", on=f"Game.{c}")
        for c in ("SmallBlind", "BigBlind", "Ante", "CurrentBlindLv")
    ]
    + [
        Rule("hand_log", "NextBlindUnixSeconds", "not_null", where="ApiTypeId = 303", on="Game.NextBlindUnixSeconds"),
        Rule("hand_log", "SeatUserIds", "not_null", where="ApiTypeId = 303"),
        Rule("hand_log", "CommunityCards", "not_null", where="ApiTypeId IN (305, 306)"),
    ]
)

_RATIOS = [
    "vpip_ratio", "pfr_ratio", "threeBet_ratio", "flopCB_ratio", "aggression_frequency",
    "went_to_showdown_ratio", "won_when_saw_flop_ratio", "won_at_showdown_ratio",
    "flop_seen_ratio", "turn_seen_ratio", "river_seen_ratio",
]

TABLE_RULES = (
    _rules("hand_events", [
        (["event_timestamp"], ["not_null"]),
        (["hand_sequence"], ["not_null", "non_negative"]),
        (["phase"], [("accepted_values", (0, 1, 2, 3))]),
        (["pot"], ["non_negative"]),
        (["ApiTypeId"], ["not_null", ("accepted_values", (303, 304, 305, 306))]),
    ])
    + _rules("hands", [
        (["hand_id"], ["unique", "not_null"]),
        (["game_type"], ["not_null", ("accepted_values", ("TOURNAMENT", "RING_GAME"))]),
        (["button_seat", "sb_seat", "bb_seat"], ["not_null", ("accepted_range", (0, 5))]),
        (["sb", "ante"], ["not_null"]),
        (["bb"], ["not_null", ("expression", "bb >= sb * 2")]),
    ])
    + _rules("player_actions", [
        (["hand_id", "event_timestamp", "player_id"], ["not_null"]),
        (["phase"], ["not_null", ("accepted_values", (0, 1, 2, 3))]),
        (["action_order", "pot"], ["not_null", "positive"]),
        (["action_name"], ["not_null", ("accepted_values", ("FOLD", "CHECK", "CALL", "BET", "RAISE", "ALL_IN"))]),
        (["bet_chip", "player_chip"], ["not_null", "non_negative"]),
        (["seat_index"], ["not_null", ("accepted_values", _SEAT_CODES)]),
    ])
    + _rules("hand_results", [
        (["hand_id", "player_id", "hole_cards", "reward_chip"], ["not_null"]),
        (["hole_cards_str"], [("expression", "hole_cards_str IS NULL OR size(hole_cards_str) IN (0, 1, 2)")]),
        (["rank_type"], [("accepted_range", (0, 12))]),
    ])
    + _rules("hand_streets", [
        (["hand_id"], ["not_null", ("relationship", ("hand_summary", "hand_id"))]),
        (["phase_name"], ["not_null", ("accepted_values", ("PREFLOP", "FLOP", "TURN", "RIVER"))]),
        (["starting_pot", "total_actions", "total_bets"], ["not_null", "non_negative"]),
        (["ending_pot"], ["not_null", "non_negative", ("expression", "ending_pot >= starting_pot")]),
        (["active_players"], ["not_null", _between("active_players", 0, 6)]),
        (["aggressive_actions"], ["not_null", "non_negative", ("expression", "aggressive_actions <= total_actions")]),
        (["fold_actions"], ["not_null", "non_negative", ("expression", "fold_actions <= total_actions")]),
        (["aggression_frequency"], ["not_null", _between("aggression_frequency", 0, 1)]),
    ])
    + _rules("hand_summary", [
        (["hand_id"], ["not_null", "unique"]),
        (["start_timestamp", "bb", "final_pot", "total_profit", "winning_hand_strength"], ["not_null"]),
        (["game_type"], ["not_null", ("relationship", ("hands", "game_type"))]),
        (["button_seat"], ["not_null", ("relationship", ("hands", "button_seat"))]),
        (["sb_seat"], ["not_null", ("relationship", ("hands", "sb_seat"))]),
        (["bb_seat"], ["not_null", ("relationship", ("hands", "bb_seat"))]),
        (["active_players"], ["not_null", _between("active_players", 1, 6)]),
        (["vpip_players"], ["not_null", _between("vpip_players", 0, "active_players")]),
        (["players_at_showdown"], ["not_null", _between("players_at_showdown", 0, "active_players")]),
        (["pfr_players"], ["not_null", _between("pfr_players", 0, "vpip_players")]),
        (["winners_at_showdown"], ["not_null", _between("winners_at_showdown", 0, "players_at_showdown")]),
        (["winners_count"], ["not_null", _between("winners_count", 1, "active_players")]),
        (["last_phase"], ["not_null", _between("last_phase", 0, 3)]),
        (["total_phases"], ["not_null", _between("total_phases", 1, 4)]),
        (["betting_phases"], ["not_null", _between("betting_phases", 0, "total_phases")]),
    ])
    + _rules("player_streets", [
        (["hand_id", "player_id", "is_vpip", "is_pfr", "is_3bet", "aggressive_actions", "passive_actions", "cbet_flop"], ["not_null"]),
        (["phase_name"], ["not_null", ("accepted_values", ("PREFLOP", "FLOP", "TURN", "RIVER"))]),
    ])
    + [Rule("player_hands", "*", "unique_combination", ("hand_id", "player_id"))]
    + _rules("player_hands", [
        (["hand_id"], ["not_null", ("relationship", ("hand_summary", "hand_id"))]),
        ([
            "player_id", "effective_stack", "final_stack", "net_profit", "m_ratio", "is_vpip", "is_pfr",
            "is_3bet", "cbet_flop", "fold_to_cbet", "went_to_showdown", "aggression_factor", "pressure_index",
        ], ["not_null"]),
        (["seat_index"], ["not_null", ("relationship", ("hands", "button_seat"))]),
        (["position"], ["not_null", ("accepted_values", ("BTN", "SB", "BB", "UTG", "HJ", "CO"))]),
        (["hand_type"], [("accepted_values", ("POCKET_PAIR", "SUITED_CONNECTOR", "SUITED", "CONNECTOR", "OFFSUIT", None))]),
        (["hand_category"], [("accepted_values", ("PREMIUM_PAIR", "MEDIUM_PAIR", "SMALL_PAIR", "PREMIUM_CARDS", "MEDIUM_CARDS", "SMALL_CARDS", None))]),
        (["hand_ranking"], ["not_null", ("accepted_values", (-1, 1, 2, 3, 4, 5, 6))]),
        (["won_at_showdown"], ["not_null", ("expression", "won_at_showdown = 0 OR went_to_showdown = 1")]),
    ])
    + _rules("player_stats", [
        (["player_id"], ["not_null", "unique"]),
        (["total_hands"], ["not_null", ("expression", "total_hands >= 10")]),
        *[([r], ["not_null", _between(r, 0, 1)]) for r in _RATIOS],
        (["aggression_factor"], ["not_null", ("expression", "aggression_factor >= 0")]),
        (["total_profit", "total_invested", "avg_profit_per_hand", "roi"], ["not_null"]),
    ])
)

ALL_RULES = SOURCE_RULES + TABLE_RULES
ROW_KINDS = ("not_null", "accepted_values", "accepted_range", "expression", "positive", "non_negative")


def _fails(rule: Rule) -> Column:
    col = rule.target
    if rule.kind == "not_null":
        cond = not_null_fails(col)
    elif rule.kind == "accepted_values":
        cond = accepted_values_fails(col, rule.arg)
    elif rule.kind == "accepted_range":
        cond = accepted_range_fails(col, *rule.arg)
    elif rule.kind == "expression":
        cond = expression_fails(rule.arg)
    elif rule.kind == "positive":
        cond = positive_fails(col)
    elif rule.kind == "non_negative":
        cond = non_negative_fails(col)
    else:
        raise ValueError(rule.kind)
    if rule.where is not None:
        cond = F.coalesce(F.expr(rule.where), F.lit(False)) & cond
    return cond


def _report_rows(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Stack a one-row table of counts r0..rn into one row per rule."""
    rows = [
        F.struct(
            F.lit(r.table).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.kind).alias("rule"),
            F.col(f"r{i}").cast("long").alias("violations"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*rows)))


def row_rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Violation counts of many row rules on one table in a single aggregate pass."""
    counts = df.agg(*[F.count_if(_fails(r)).alias(f"r{i}") for i, r in enumerate(rules)])
    return _report_rows(counts, rules)


def _key_rule_count(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[rule.table]
    if rule.kind == "unique":
        bad = check_unique(df, rule.column)
    elif rule.kind == "unique_combination":
        bad = check_unique_combination(df, list(rule.arg))
    elif rule.kind == "relationship":
        parent, field = rule.arg
        bad = check_relationship(df, rule.column, tables[parent], field)
    else:
        raise ValueError(rule.kind)
    return bad.agg(F.count(F.lit(1)).alias("r0")).transform(lambda c: _report_rows(c, [rule]))


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Violation count of every rule whose table is given: table_name, column_name, rule, violations."""
    parts = []
    for name, df in tables.items():
        row_rules = [r for r in rules if r.table == name and r.kind in ROW_KINDS]
        if row_rules:
            parts.append(row_rule_counts(df, row_rules))
    for rule in rules:
        if rule.kind not in ROW_KINDS and rule.table in tables:
            parts.append(_key_rule_count(rule, tables))
    return reduce(DataFrame.unionByName, parts)


def source_quality_report(log: DataFrame) -> DataFrame:
    """The 22 rules of the raw source, every landed row counted: column, rule, violations."""
    return row_rule_counts(log, list(SOURCE_RULES)).select(
        F.col("column_name").alias("column"), "rule", "violations"
    )
