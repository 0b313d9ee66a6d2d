"""Event schema and the code tables of the game-client log."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Nested structures of one landed event record.
PROGRESS_TYPE = StructType(
    [
        StructField("Phase", IntegerType()),
        StructField("NextActionSeat", IntegerType()),
        StructField("Pot", LongType()),
    ]
)

GAME_TYPE = StructType(
    [
        StructField("ButtonSeat", IntegerType()),
        StructField("SmallBlindSeat", IntegerType()),
        StructField("BigBlindSeat", IntegerType()),
        StructField("SmallBlind", LongType()),
        StructField("BigBlind", LongType()),
        StructField("Ante", LongType()),
        StructField("CurrentBlindLv", IntegerType()),
        StructField("NextBlindUnixSeconds", LongType()),
    ]
)

PLAYER_TYPE = StructType([StructField("HoleCards", ArrayType(IntegerType()))])

RESULT_TYPE = StructType(
    [
        StructField("UserId", LongType()),
        StructField("HoleCards", ArrayType(IntegerType())),
        StructField("RankType", IntegerType()),
        StructField("HandRanking", IntegerType()),
        StructField("Ranking", IntegerType()),
        StructField("RewardChip", LongType()),
    ]
)

# The fixed schema applied to every JSON event record (keys are case-sensitive).
EVENT_SCHEMA = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("ApiTypeId", IntegerType()),
        StructField("HandId", LongType()),
        StructField("Progress", PROGRESS_TYPE),
        StructField("ActionType", IntegerType()),
        StructField("Chip", LongType()),
        StructField("BetChip", LongType()),
        StructField("SeatIndex", IntegerType()),
        StructField("Game", GAME_TYPE),
        StructField("SeatUserIds", ArrayType(LongType())),
        StructField("Player", PLAYER_TYPE),
        StructField("CommunityCards", ArrayType(IntegerType())),
        StructField("Results", ArrayType(RESULT_TYPE)),
    ]
)

# A landed event row: where the record came from, then the record itself.
LOG_SCHEMA = StructType(
    [
        StructField("recorder_id", LongType()),
        StructField("source_file", StringType()),
        StructField("file_pos", IntegerType()),
        StructField("landed_at", TimestampNTZType()),
        *EVENT_SCHEMA.fields,
    ]
)

# A landing file waiting to be ingested.
LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

# Event type codes used by the hand model.
DEAL = 303
ACTION = 304
STREET_DEAL = 305
RESULT = 306
GAMEPLAY_TYPES = (DEAL, ACTION, STREET_DEAL, RESULT)

# The 25 event type codes of the game client and their names.
EVENT_TYPE_NAMES = {
    201: "RES_ENTRY_QUEUED",
    202: "RES_ACTION_COMPLETED",
    203: "RES_ENTRY_CANCEL_QUEUED",
    204: "RES_HAND_STARTED",
    205: "RES_TIME_REMAINED",
    206: "RES_STAMP_SENT",
    210: "RES_OPEN_FOLDED_HAND",
    212: "RES_LEAVE_COMPLETED",
    213: "RES_ENTRY_CANCELED",
    214: "RES_ADDON_COMPLETED",
    215: "RES_ADDON_READY",
    301: "EVT_PLAYER_JOIN",
    303: "EVT_DEAL",
    304: "EVT_ACTION",
    305: "EVT_DEAL_ROUND",
    306: "EVT_HAND_RESULTS",
    307: "EVT_SESSION_STARTED",
    308: "EVT_SESSION_DETAILS",
    309: "EVT_SESSION_RESULTS",
    310: "EVT_STAMP_RECEIVED",
    311: "EVT_HAND_COMPLETED",
    313: "EVT_PLAYER_SEAT_ASSIGNED",
    314: "EVT_REWARD_CHANGED",
    317: "EVT_BLIND_RAISED",
    319: "EVT_ENTRY_COMPLETED",
}

# Action codes of an action event.
ACTION_NAMES = {0: "CHECK", 1: "BET", 2: "FOLD", 3: "CALL", 4: "RAISE", 5: "ALL_IN"}

# Betting rounds by phase number.
PHASE_NAMES = {0: "PREFLOP", 1: "FLOP", 2: "TURN", 3: "RIVER"}

# Action groups. They differ on ALL_IN on purpose: the per-street player table
# treats an all-in as voluntary and aggressive, the per-hand tables do not.
AGGRESSIVE = ("BET", "RAISE", "ALL_IN")
PASSIVE = ("CALL",)
BET_OR_RAISE = ("BET", "RAISE")
VOLUNTARY = ("BET", "RAISE", "CALL")

# Seats at a table, used in position arithmetic.
SEATS = 6

# Recorder stream order: event time, then landed file and position in it.
STREAM_ORDER = ("timestamp", "source_file", "file_pos")

# The same order on staged tables, which carry the event time as a timestamp.
STAGED_ORDER = ("event_timestamp", "source_file", "file_pos")

# Hand key on staged tables: one recorder stream, one hand number in it.
HAND_KEY = ("recorder_id", "hand_sequence")
# The key of hands with a known id. With the id in front, tables in buckets of it are grouped and joined where they lie.
KNOWN_HAND = ("hand_id", *HAND_KEY)
