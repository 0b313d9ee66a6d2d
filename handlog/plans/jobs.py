"""One job per output table: each reads the tables it needs from a folder of
Parquet tables (``<folder>/<table>.parquet``) and returns the result DataFrame.

The jobs compose the operators end to end from the landed log, so each plan
starts at the scan and Catalyst sees the whole chain (filters and column
pruning reach the Parquet reader; partitioning is reused between steps).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handlog.operators import activity, actions, chips, hands, histories, players, quality, results, sessionize
from handlog.operators import records, reports, stats, streets, styles, summary
from handlog.plans.layers import build_layers, layer_counts, shared_scratch, tables_root
from handlog.plans.staging import scratch_path, stored, stored_by
from handlog.schema import KNOWN_HAND, STAGED_ORDER, STREET_DEAL
from handlog.sources import files
from handlog.sources.hand_log import read_table
from handlog.streaming import ingest


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hand_log")


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")


def _recorders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recorders")


#: What hands, actions and streets are made from. Other columns would be shuffled and stored for nothing.
_EVENT_COLUMNS = (
    *KNOWN_HAND, *STAGED_ORDER, "ApiTypeId", "Phase", "NextActionSeat", "ActionType", "BetChip", "Pot", "Chip", "SeatIndex",
    *[c for c in hands.DEAL_COLUMNS if c not in STAGED_ORDER], "CommunityCards",
)


class _Staged:
    """The staged tables of one folder, for jobs that read them more than once.

    Each is stored on first use, so the branches of a job share one computation
    and a lost executor costs no more than a read. Every job stores its own
    copies; nothing stays cached that later rows could make stale. ``payload`` names
    the event columns that the job reads beyond those of hands and actions. Without
    ``boards``, street deals and board cards are neither shuffled nor stored, and hands
    lack their two board columns."""

    def __init__(self, spark: SparkSession, folder: str, *payload: str | Column, boards: bool = True):
        self.spark, self.folder, self.payload, self.boards = spark, folder, payload, boards

    @cached_property
    def log(self) -> DataFrame:
        return _log(self.spark, self.folder)

    @cached_property
    def events(self) -> DataFrame:
        """Events of hands with a known id: no other table takes rows of unfinished hands."""
        known = sessionize.hand_events(self.log).where("hand_id IS NOT NULL").select(*_EVENT_COLUMNS, *self.payload)
        if not self.boards:
            known = known.where(F.col("ApiTypeId") != STREET_DEAL).withColumn("CommunityCards", F.lit(None).cast("array<int>"))
        return stored_by(known, "hand_events", "hand_id")

    @cached_property
    def actions(self) -> DataFrame:
        return stored_by(actions.player_actions(self.events), "player_actions", "hand_id", dealt=True)

    @cached_property
    def hands(self) -> DataFrame:
        rows = hands.hands(self.events)
        if not self.boards:
            rows = rows.drop("community_cards", "community_cards_str")
        return stored_by(rows, "hands", "hand_id", dealt=True)

    @cached_property
    def results(self) -> DataFrame:
        return stored_by(results.hand_results(self.log), "hand_results", "hand_id")

    @cached_property
    def player_hands(self) -> DataFrame:
        return players.player_hands(self.hands, self.actions, self.results)

    @cached_property
    def stat_inputs(self) -> DataFrame:
        return stats.player_stat_inputs(players.player_streets(self.actions), self.player_hands, self.hands)

    @cached_property
    def hand_summary(self) -> DataFrame:
        return summary.hand_summary(self.hands, self.actions, self.results)


def _hand_events(spark, folder):
    return sessionize.hand_events(_log(spark, folder))


def _player_actions(spark, folder):
    return actions.player_actions(_hand_events(spark, folder))


def _hands(spark, folder):
    return hands.hands(_hand_events(spark, folder))


def _hand_results(spark, folder):
    return results.hand_results(_log(spark, folder))


def _player_streets(spark, folder):
    return players.player_streets(_player_actions(spark, folder))


def _player_hands(spark, folder):
    return _Staged(spark, folder, boards=False).player_hands


def _stat_inputs(spark, folder):
    return _Staged(spark, folder, boards=False).stat_inputs


def _hand_summary(spark, folder):
    return _Staged(spark, folder).hand_summary


# Sources and ingestion.
def read_event_files(spark, folder):
    return files.read_event_files(_landing(spark, folder))


def parse_events(spark, folder):
    return files.parse_events(_landing(spark, folder))


def landing_file_audit(spark, folder):
    return files.landing_file_audit(_landing(spark, folder))


def ingest_event_files(spark, folder):
    root = shared_scratch(spark, "ingested")
    table = f"{root}/events"
    ingest.append_event_files(_landing(spark, folder), table, f"{root}/manifest", f"{root}/quarantine")
    return ingest.read_ingested(spark, table)


def event_time(spark, folder):
    return activity.event_times(_log(spark, folder))


def event_type_names(spark, folder):
    return activity.event_type_names(_log(spark, folder))


def duplicate_events_report(spark, folder):
    return activity.duplicate_events_report(_log(spark, folder))


def recorder_activity(spark, folder):
    return activity.recorder_activity(_log(spark, folder), _recorders(spark, folder))


# Sessionization.
def gameplay_events(spark, folder):
    return sessionize.gameplay_events(_log(spark, folder))


def event_gaps(spark, folder):
    return sessionize.event_gaps(_log(spark, folder))


def hand_sequence(spark, folder):
    return sessionize.hand_sequence(_log(spark, folder))


def hand_validity(spark, folder):
    return sessionize.hand_validity(_log(spark, folder))


def backfill_hand_id(spark, folder):
    return sessionize.backfill_hand_id(_log(spark, folder))


def hand_events(spark, folder):
    return stored(_hand_events(spark, folder), "hand_events")


def invalid_hands_report(spark, folder):
    return sessionize.invalid_hands_report(_log(spark, folder))


# Hands.
def hand_headers(spark, folder):
    return hands.hand_headers(_hand_events(spark, folder))


def game_type(spark, folder):
    return hands.game_type(_hand_events(spark, folder))


def hand_end_time(spark, folder):
    return hands.hand_end_time(_hand_events(spark, folder))


def street_cards(spark, folder):
    return hands.street_cards(_hand_events(spark, folder))


def board(spark, folder):
    return hands.board(_hand_events(spark, folder))


def label_cards(spark, folder):
    return hands.label_cards(_log(spark, folder))


def hands_table(spark, folder):
    return _Staged(spark, folder).hands


def hand_records(spark, folder, path: str | None = None):
    """Write one JSON record per finished hand to ``path`` (a new scratch path when not given); the records read back."""
    staged = _Staged(spark, folder, "HoleCards", "Results")
    nested = records.hand_records(staged.hands, staged.actions, staged.events)
    path = path or scratch_path(spark, "hand_records")
    nested.write.json(path, compression="gzip")
    return spark.read.schema(nested.schema).json(path)


# Actions.
def decode_actions(spark, folder):
    return actions.decode_actions(_hand_events(spark, folder))


def repair_final_phase(spark, folder):
    return actions.repair_final_phase(_hand_events(spark, folder))


def action_order(spark, folder):
    return actions.action_order(_hand_events(spark, folder))


def player_actions(spark, folder):
    return _Staged(spark, folder, boards=False).actions


def classify_actions(spark, folder):
    return actions.classify_actions(_player_actions(spark, folder))


def action_pressure(spark, folder):
    return actions.action_pressure(_player_actions(spark, folder))


def action_diversity(spark, folder):
    return actions.action_diversity(_player_actions(spark, folder))


def previous_action(spark, folder):
    return actions.previous_action(_player_actions(spark, folder))


# Results.
def hand_results(spark, folder):
    return _Staged(spark, folder).results


def starting_hand_notation(spark, folder):
    return results.starting_hand_notation_of(_hand_results(spark, folder))


def starting_hand_type(spark, folder):
    return results.starting_hand_type_of(_hand_results(spark, folder))


def starting_hand_category(spark, folder):
    return results.starting_hand_category_of(_hand_results(spark, folder))


def result_outcomes(spark, folder):
    return results.result_outcomes(_hand_results(spark, folder))


def starting_hand_outcomes(spark, folder):
    return results.starting_hand_outcomes(_hand_results(spark, folder))


def orphan_results(spark, folder):
    return results.orphan_results(_log(spark, folder), _hands(spark, folder))


def hero_hand_outcomes(spark, folder):
    staged = _Staged(spark, folder, "HoleCards", "Results")
    return activity.hero_hand_outcomes(staged.events, staged.hands, _recorders(spark, folder))


# Streets and hand summary.
def street_transitions(spark, folder):
    return streets.street_transitions(_hand_events(spark, folder))


def street_pots(spark, folder):
    return streets.street_pots(_hand_events(spark, folder))


def street_action_counts(spark, folder):
    return streets.street_action_counts(_player_actions(spark, folder))


def hand_streets(spark, folder):
    staged = _Staged(spark, folder)
    return stored(streets.hand_streets(staged.events, staged.actions), "hand_streets")


def showdown_summary(spark, folder):
    return summary.showdown_summary(_hand_results(spark, folder))


def final_pot(spark, folder):
    return summary.final_pot(_hand_results(spark, folder))


def active_players(spark, folder):
    staged = _Staged(spark, folder, boards=False)
    return summary.active_players(staged.actions, staged.hands, staged.results)


def preflop_participation(spark, folder):
    return summary.preflop_participation(_player_actions(spark, folder))


def hand_phase_summary(spark, folder):
    return summary.hand_phase_summary(_player_actions(spark, folder))


def hand_summary(spark, folder):
    return stored(_hand_summary(spark, folder), "hand_summary")


def stakes_summary(spark, folder):
    return summary.stakes_summary(_hand_summary(spark, folder))


# Players.
def player_streets(spark, folder):
    return stored(_player_streets(spark, folder), "player_streets")


def street_preflop_flags(spark, folder):
    return players.street_preflop_flags(_player_actions(spark, folder))


def street_cbet(spark, folder):
    return players.street_cbet(_player_actions(spark, folder))


def hand_preflop_flags(spark, folder):
    return players.hand_preflop_flags(_player_actions(spark, folder))


def hand_cbet(spark, folder):
    return players.hand_cbet(_player_actions(spark, folder))


def fold_to_cbet(spark, folder):
    return players.fold_to_cbet(_player_actions(spark, folder))


def stack_metrics(spark, folder):
    return players.stack_metrics(_player_actions(spark, folder))


def hand_aggression(spark, folder):
    return players.hand_aggression(_player_actions(spark, folder))


def table_position(spark, folder):
    staged = _Staged(spark, folder, boards=False)
    return players.table_position(staged.actions, staged.hands)


def stack_depth(spark, folder):
    return players.stack_depth(_player_actions(spark, folder))


def player_hands(spark, folder):
    return stored(_player_hands(spark, folder), "player_hands")


def position_stats(spark, folder):
    return stats.position_stats(_player_hands(spark, folder))


def player_positions_stats(spark, folder):
    return stats.player_positions_stats(_player_hands(spark, folder))


def win_rates(spark, folder):
    staged = _Staged(spark, folder, chips.rewards_only(), boards=False)
    return chips.win_rates(staged.hands, staged.actions, staged.events)


def player_pairs(spark, folder):
    staged = _Staged(spark, folder, chips.rewards_only(), boards=False)
    return chips.player_pairs(staged.hands, staged.actions, staged.events)


def player_styles(spark, folder):
    return styles.player_styles(player_stats(spark, folder))


def player_sessions(spark, folder):
    staged = _Staged(spark, folder, chips.rewards_only(), boards=False)
    return histories.player_sessions(staged.hands, staged.actions, staged.events)


def stats_before_hand(spark, folder):
    staged = _Staged(spark, folder, boards=False)
    return histories.stats_before_hand(staged.hands, staged.actions)


def bot_signals(spark, folder):
    staged = _Staged(spark, folder, chips.rewards_only())
    sessions = histories.player_sessions(staged.hands, staged.actions, staged.events)
    return histories.bot_signals(staged.actions, staged.events, sessions)


def hero_leaks(spark, folder):
    staged = _Staged(spark, folder, chips.rewards_only(), boards=False)
    rates = chips.win_rates(staged.hands, staged.actions, staged.events)
    return histories.hero_leaks(_recorders(spark, folder), stored(stats.player_stats(staged.stat_inputs), "player_stats"), rates)


def stack_trajectory(spark, folder):
    staged = _Staged(spark, folder, chips.rewards_only(), boards=False)
    tournaments = read_table(spark, folder, "tournaments")
    return chips.stack_trajectory(staged.hands, staged.actions, staged.events, tournaments)


# Statistics.
def player_stat_inputs(spark, folder):
    return _stat_inputs(spark, folder)


def player_stats(spark, folder):
    return stored(stats.player_stats(_stat_inputs(spark, folder)), "player_stats")


def preflop_rates(spark, folder):
    return stats.preflop_rates(_stat_inputs(spark, folder))


def cbet_rate(spark, folder):
    return stats.cbet_rate(_stat_inputs(spark, folder))


def aggression_rates(spark, folder):
    return stats.aggression_rates(_stat_inputs(spark, folder))


def showdown_rates(spark, folder):
    return stats.showdown_rates(_stat_inputs(spark, folder))


def street_funnel(spark, folder):
    return stats.street_funnel(_stat_inputs(spark, folder))


def street_win_rates(spark, folder):
    return stats.street_win_rates(_stat_inputs(spark, folder))


def profitability(spark, folder):
    return stats.profitability(_stat_inputs(spark, folder))


def profitability_per_hand(spark, folder):
    return stats.profitability_per_hand(_stat_inputs(spark, folder))


def hero_stats(spark, folder):
    return stats.hero_stats(_recorders(spark, folder), stats.player_stats(_stat_inputs(spark, folder)))


# Data-quality checks.
def check_not_null(spark, folder):
    return quality.check_not_null(_player_actions(spark, folder), "player_id").select(
        "source_file", "file_pos", "hand_id", "seat_index", "player_id"
    )


def check_unique(spark, folder):
    return quality.check_unique(_hands(spark, folder), "hand_id")


def check_unique_combination(spark, folder):
    return quality.check_unique_combination(_player_hands(spark, folder), ["hand_id", "player_id"])


def check_accepted_values(spark, folder):
    return quality.check_accepted_values(_log(spark, folder), "ActionType", (0, 1, 2, 3, 4, 5)).select(
        "source_file", "file_pos", "ApiTypeId", "ActionType"
    )


def check_accepted_range(spark, folder):
    return quality.check_accepted_range(_hand_results(spark, folder), "rank_type", 0, 12).select(
        "source_file", "file_pos", "result_index", "rank_type"
    )


def check_expression(spark, folder):
    return quality.check_expression(_hands(spark, folder), "bb >= sb * 2").select(
        "recorder_id", "hand_sequence", "hand_id", "sb", "bb"
    )


def check_relationship(spark, folder):
    staged = _Staged(spark, folder)
    street_rows = streets.hand_streets(staged.events, staged.actions)
    per_hand = staged.hand_summary
    return quality.check_relationship(street_rows, "hand_id", per_hand, "hand_id").select("hand_id", "phase_name")


def check_positive(spark, folder):
    return quality.check_positive(_player_actions(spark, folder), "pot").select(
        "source_file", "file_pos", "hand_id", "pot"
    )


def check_non_negative(spark, folder):
    return quality.check_non_negative(_player_actions(spark, folder), "bet_chip").select(
        "source_file", "file_pos", "hand_id", "bet_chip"
    )


def check_scoped(spark, folder):
    return quality.check_scoped(
        _log(spark, folder), quality.check_not_null, "ApiTypeId = 306", col="HandId"
    ).select("recorder_id", "source_file", "file_pos", "timestamp")


def source_quality_report(spark, folder):
    return quality.source_quality_report(_log(spark, folder))


def write_layers(spark, folder, root: str | None = None):
    """Store the nine tables under ``root`` (see ``tables_root``) in place of the
    version before, and count their rows. ``layers.current_tables`` reads them."""
    root = root or tables_root(spark, folder)
    return layer_counts(spark, build_layers(spark, _log(spark, folder), root))


def quality_report(spark, folder, root: str | None = None):
    """Build and store the nine tables, then count every declared rule's violations."""
    root = root or shared_scratch(spark, "layers")
    stored = build_layers(spark, _log(spark, folder), root).read_all(spark)
    return quality.quality_report({"hand_log": _log(spark, folder), **stored})


def refresh_from_landing(spark, folder, root: str | None = None):
    """Take the landing files into the event log, rebuild the nine tables over all
    events, count every declared rule's violations, and return the player statistics.

    The landed log stays where it is; ``root`` holds the events that landing files
    add to it (``events``), refused files and records (``quarantine``), the tables
    and the counts (``violations``). With the same root, a second run adds nothing.
    Violations are recorded and stop nothing."""
    root = root or shared_scratch(spark, "refreshed")
    landed, table = _log(spark, folder), f"{root}/events"
    ingest.append_event_files(_landing(spark, folder), table, f"{root}/manifest", f"{root}/quarantine", landed)
    log = landed.select(*files.LOG_COLUMNS).unionByName(ingest.read_ingested(spark, table))
    tables = build_layers(spark, log, root).read_all(spark)
    quality.quality_report({"hand_log": log, **tables}).write.mode("overwrite").parquet(f"{root}/violations")
    return tables["player_stats"]


# Reports.
def daily_recorder_health(spark, folder):
    return reports.daily_recorder_health(_log(spark, folder))


def showdown_strength(spark, folder):
    return reports.showdown_strength(_hand_results(spark, folder))
