"""Hand-built event logs with known answers.

The hands are made up for the tests: a six-seat hand between players 101-106
that goes to a river showdown, plus variants (slow action, unfinished hand,
ring game). Chips follow the bets; timestamps are 2 s apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from handlog.schema import LOG_SCHEMA

SEATS = [101, 102, 103, 104, 105, 106]
BASE_MS = 1_700_000_000_000
LANDED = dt.datetime(2023, 11, 15, 0, 0, 0)

# (type, phase, seat, action, bet, chip, pot, next seat, cards)
SHOWDOWN_HAND = [
    (303, 0, None, None, None, None, 150, 3, None),
    (304, 0, 3, 2, 0, 1000, 150, 4, None),
    (304, 0, 4, 4, 300, 700, 450, 5, None),
    (304, 0, 5, 2, 0, 1000, 450, 0, None),
    (304, 0, 0, 2, 0, 1000, 450, 1, None),
    (304, 0, 1, 2, 0, 950, 450, 2, None),
    (304, 0, 2, 3, 200, 700, 650, -1, None),
    (305, 1, None, None, None, None, 650, 2, [49, 46, 3]),
    (304, 1, 2, 0, 0, 700, 650, 4, None),
    (304, 1, 4, 1, 200, 500, 850, 2, None),
    (304, 1, 2, 3, 200, 500, 1050, -1, None),
    (305, 2, None, None, None, None, 1050, 2, [32]),
    (304, 2, 2, 0, 0, 500, 1050, 4, None),
    (304, 2, 4, 0, 0, 500, 1050, -1, None),
    (305, 3, None, None, None, None, 1050, 2, [5]),
    (304, 3, 2, 0, 0, 500, 1050, 4, None),
    (304, 3, 4, 0, 0, 500, 1050, -2, None),
    (306, None, None, None, None, None, None, None, []),
]
SHOWDOWN_RESULTS = [(105, [48, 44], 7, 1, 1050), (103, [38, 39], 8, 2, 0)]


def hand_rows(
    hand_id: int = 9001,
    start_ms: int = BASE_MS,
    recorder: int = 1,
    file_name: str | None = None,
    next_blind: int = 1_700_000_600,
    gaps_ms: dict[int, int] | None = None,
    drop: tuple[int, ...] = (),
    template=SHOWDOWN_HAND,
    results=SHOWDOWN_RESULTS,
) -> list[tuple]:
    """Rows of one hand in the landed-log layout. ``gaps_ms`` replaces the gap
    before the given row index; ``drop`` leaves rows out."""
    file_name = file_name or f"rec/{recorder}/2023/11/14/hand-{hand_id}.json"
    gaps_ms = gaps_ms or {}
    rows, ts = [], start_ms
    for i, (kind, phase, seat, action, bet, chip, pot, nxt, cards) in enumerate(template):
        if i:
            ts += gaps_ms.get(i, 2000)
        if i in drop:
            continue
        progress = None if kind == 306 else (phase, nxt, pot)
        game = (0, 1, 2, 50, 100, 0, 1, next_blind) if kind == 303 else None
        seats = list(SEATS) if kind == 303 else None
        player = ([27, 28],) if kind == 303 else None
        result_list = [(u, c, rt, hr, None, rw) for (u, c, rt, hr, rw) in results] if kind == 306 else None
        rows.append(
            (
                recorder, file_name, i, LANDED, ts, kind, hand_id if kind == 306 else None, progress,
                action, chip, bet, seat, game, seats, player, cards, result_list,
            )
        )
    return rows


def log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOG_SCHEMA)


def repeated_hands(copies: int, **kwargs) -> list[tuple]:
    """``copies`` showdown hands with new ids, 100 s apart."""
    rows = []
    for k in range(copies):
        rows += hand_rows(hand_id=9001 + k, start_ms=BASE_MS + 100_000 * k, **kwargs)
    return rows
