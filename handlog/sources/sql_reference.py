"""DuckDB statements of what the landing-file readers return, used to test them.

They validate files with DuckDB's own JSON functions rather than a typed
parse, and group re-deliveries by the stripped text itself rather than a digest.
"""

from __future__ import annotations

_CHECKED = r"""
stripped AS (
  SELECT file_name, landed_at,
    regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\s+$', '') AS text
  FROM log_files
),
checked AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'ARRAY'
      AND list_bool_and(list_transform(CAST(json_extract(text, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
    THEN CAST(json_array_length(text) AS INTEGER) END AS records
  FROM stripped
)"""

LANDING_FILE_AUDIT = f"""WITH {_CHECKED},
firsts AS (SELECT text, arg_min(file_name, (landed_at, file_name)) AS first_file FROM checked GROUP BY text)
SELECT c.file_name, c.landed_at,
  CASE WHEN c.records IS NULL THEN 'invalid' WHEN f.first_file <> c.file_name THEN 'redelivery' ELSE 'ok' END AS status,
  c.records, CASE WHEN c.records IS NOT NULL AND f.first_file <> c.file_name THEN f.first_file END AS original_file
FROM checked c JOIN firsts f USING (text)"""

READ_EVENT_FILES = f"""WITH {_CHECKED},
elements AS (
  SELECT file_name, CAST(json_extract(text, '$[*]') AS JSON[]) AS items FROM checked WHERE records IS NOT NULL
)
SELECT file_name, CAST(i - 1 AS INTEGER) AS file_pos, CAST(items[i] AS VARCHAR) AS record
FROM elements, range(1, len(items) + 1) AS t(i)"""


def _whole(path: str, sql_type: str, root: str = "e") -> str:
    """A JSON integer at ``path``; any other JSON type (a string, say) gives NULL."""
    return (f"CASE WHEN json_type({root}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({root}, '{path}') AS {sql_type}) END")


def _list(path: str, sql_type: str, root: str = "e") -> str:
    return (f"CASE WHEN json_type({root}, '{path}') = 'ARRAY' "
            f"THEN CAST(json_extract({root}, '{path}') AS {sql_type}[]) END")


def _object(path: str, fields: str, root: str = "e") -> str:
    return f"CASE WHEN json_type({root}, '{path}') = 'OBJECT' THEN struct_pack({fields}) END"


_PROGRESS = _object("$.Progress", ", ".join([
    f"Phase := {_whole('$.Progress.Phase', 'INTEGER')}",
    f"NextActionSeat := {_whole('$.Progress.NextActionSeat', 'INTEGER')}",
    f"Pot := {_whole('$.Progress.Pot', 'BIGINT')}",
]))
_GAME_FIELDS = [("ButtonSeat", "INTEGER"), ("SmallBlindSeat", "INTEGER"), ("BigBlindSeat", "INTEGER"),
                ("SmallBlind", "BIGINT"), ("BigBlind", "BIGINT"), ("Ante", "BIGINT"),
                ("CurrentBlindLv", "INTEGER"), ("NextBlindUnixSeconds", "BIGINT")]
_GAME = _object("$.Game", ", ".join(f"{n} := {_whole('$.Game.' + n, t)}" for n, t in _GAME_FIELDS))
_PLAYER = _object("$.Player", f"HoleCards := {_list('$.Player.HoleCards', 'INTEGER')}")
_RESULT = _object("$", ", ".join([
    f"UserId := {_whole('$.UserId', 'BIGINT', 'r')}", f"HoleCards := {_list('$.HoleCards', 'INTEGER', 'r')}",
    f"RankType := {_whole('$.RankType', 'INTEGER', 'r')}", f"HandRanking := {_whole('$.HandRanking', 'INTEGER', 'r')}",
    f"Ranking := {_whole('$.Ranking', 'INTEGER', 'r')}", f"RewardChip := {_whole('$.RewardChip', 'BIGINT', 'r')}",
]), root="r")
_RESULTS = (f"CASE WHEN json_type(e, '$.Results') = 'ARRAY' THEN list_transform("
            f"CAST(json_extract(e, '$.Results') AS JSON[]), lambda r: {_RESULT}) END")

_TYPED = f"""{_CHECKED},
firsts AS (SELECT text, arg_min(file_name, (landed_at, file_name)) AS first_file FROM checked GROUP BY text),
elements AS (
  SELECT c.file_name, c.landed_at, f.first_file = c.file_name AS first_delivery,
    CAST(json_extract(c.text, '$[*]') AS JSON[]) AS items
  FROM checked c JOIN firsts f USING (text) WHERE c.records IS NOT NULL
),
typed AS (
  SELECT file_name, landed_at, first_delivery, CAST(i - 1 AS INTEGER) AS file_pos, items[i] AS e
  FROM elements, range(1, len(items) + 1) AS t(i)
),
events AS (
  SELECT file_name, landed_at, first_delivery, file_pos,
    {_whole('$.timestamp', 'BIGINT')} AS timestamp, {_whole('$.ApiTypeId', 'INTEGER')} AS ApiTypeId,
    {_whole('$.HandId', 'BIGINT')} AS HandId, {_PROGRESS} AS Progress,
    {_whole('$.ActionType', 'INTEGER')} AS ActionType, {_whole('$.Chip', 'BIGINT')} AS Chip,
    {_whole('$.BetChip', 'BIGINT')} AS BetChip, {_whole('$.SeatIndex', 'INTEGER')} AS SeatIndex,
    {_GAME} AS Game, {_list('$.SeatUserIds', 'BIGINT')} AS SeatUserIds, {_PLAYER} AS Player,
    {_list('$.CommunityCards', 'INTEGER')} AS CommunityCards, {_RESULTS} AS Results
  FROM typed
)"""

PARSE_EVENTS = f"""WITH {_TYPED}
SELECT file_name, file_pos, timestamp, ApiTypeId, HandId, Progress.Phase AS Phase,
  Progress.NextActionSeat AS NextActionSeat, Progress.Pot AS Pot, ActionType, Chip, BetChip, SeatIndex,
  Game.ButtonSeat AS ButtonSeat, Game.SmallBlindSeat AS SmallBlindSeat, Game.BigBlindSeat AS BigBlindSeat,
  Game.SmallBlind AS SmallBlind, Game.BigBlind AS BigBlind, Game.Ante AS Ante,
  Game.CurrentBlindLv AS CurrentBlindLv, Game.NextBlindUnixSeconds AS NextBlindUnixSeconds,
  SeatUserIds, Player.HoleCards AS HoleCards, CommunityCards, Results
FROM events"""

INGEST_EVENT_FILES = f"""WITH {_TYPED}
SELECT CAST(regexp_extract(file_name, 'rec/([0-9]+)', 1) AS BIGINT) AS recorder_id, file_name AS source_file,
  file_pos, landed_at, timestamp, ApiTypeId, HandId, Progress, ActionType, Chip, BetChip, SeatIndex, Game,
  SeatUserIds, Player, CommunityCards, Results
FROM events WHERE first_delivery"""

REFERENCE = {
    "landing_file_audit": LANDING_FILE_AUDIT,
    "read_event_files": READ_EVENT_FILES,
    "parse_events": PARSE_EVENTS,
    "ingest_event_files": INGEST_EVENT_FILES,
    "stream_ingest_event_files": INGEST_EVENT_FILES,
}
