"""Column-level helpers: every function returns a ``Column`` built from Spark
built-ins, so the expressions stay inside whole-stage code generation."""

from handlog.functions.cards import (
    card_labels,
    hole_card_ranks,
    starting_hand_category,
    starting_hand_notation,
    starting_hand_type,
)
from handlog.functions.codes import action_name, code_name, event_type_name, phase_name
from handlog.functions.ratios import capped_ratio, rounded_quotient
from handlog.functions.time import event_time, whole_seconds

__all__ = [
    "action_name",
    "capped_ratio",
    "card_labels",
    "code_name",
    "event_time",
    "event_type_name",
    "hole_card_ranks",
    "phase_name",
    "rounded_quotient",
    "starting_hand_category",
    "starting_hand_notation",
    "starting_hand_type",
    "whole_seconds",
]
