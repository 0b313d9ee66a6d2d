"""Raw landing files: one JSON array of event objects per file.

The landing table holds one row per file (file_name, landed_at, content).
A file is valid when its content, after one leading byte-order mark and any
trailing white space are dropped, is a single JSON array of objects. A
re-delivery is a file whose stripped content equals that of a file landed
earlier (earlier landed_at, ties by smaller file_name).

Everything is per-file work on executors; re-deliveries are found from file
names and content digests alone, so file texts are not shuffled for it. A JSON
array cannot be split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import json
import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from handlog.functions.codes import event_type_name
from handlog.functions.time import event_time
from handlog.schema import EVENT_SCHEMA

RECORD_ARRAY = ArrayType(StringType())
EVENT_ARRAY = ArrayType(EVENT_SCHEMA)
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FLAT_EVENT_COLUMNS = [
    "timestamp", "ApiTypeId", "HandId", "Phase", "NextActionSeat", "Pot", "ActionType", "Chip",
    "BetChip", "SeatIndex", "ButtonSeat", "SmallBlindSeat", "BigBlindSeat", "SmallBlind",
    "BigBlind", "Ante", "CurrentBlindLv", "NextBlindUnixSeconds", "SeatUserIds", "HoleCards",
    "CommunityCards", "Results",
]
LOG_COLUMNS = [
    "recorder_id", "source_file", "file_pos", "landed_at", "timestamp", "ApiTypeId", "HandId",
    "Progress", "ActionType", "Chip", "BetChip", "SeatIndex", "Game", "SeatUserIds", "Player",
    "CommunityCards", "Results",
]
REQUIRED_COLUMNS = ["recorder_id", "timestamp", "ApiTypeId"]


def stripped_content(content: Column | str = "content") -> Column:
    """Content without one leading U+FEFF and without trailing white space."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(F.regexp_replace(c, "^\\x{FEFF}", ""), "\\s+$", "")


def literal_path(folder: str) -> str:
    """The folder as a path to load: Spark reads brackets, braces, stars and question marks as patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", folder)


def landed_files(texts: DataFrame, folder: str) -> DataFrame:
    """Landing rows from whole text files read below ``folder``, an absolute path or URL.

    The file name is the path below the folder, the landing time the file's modification time."""
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = posixpath.normpath(re.sub(scheme, "", folder)).lstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(F.ltrim(F.regexp_replace(path, scheme, ""), F.lit("/")), len(root) + 2, 1 << 30)
    return texts.select(
        F.ltrim(below, F.lit("/")).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("content"),
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of every ``*.json`` file that stands at any depth below ``folder`` now."""
    texts = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    return landed_files(texts.text(literal_path(folder), wholetext=True), folder)


def _is_one_array(text: Column) -> Column:
    """Whether the text is one JSON array and nothing else.

    Spark's JSON readers stop at the end of the first value. Here the text is
    followed by its own digest in an outer array: the digest is the second
    element only if exactly one value stands before it."""
    digest = F.sha2(text, 256)
    followed = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return text.rlike("^\\s*\\[") & F.coalesce(F.get_json_object(followed, "$[1]") == digest, F.lit(False))


def _events(text: Column) -> Column:
    """Typed elements of a valid file, NULL for an invalid one. A key of the
    wrong JSON type becomes NULL on its own; key names are case-sensitive."""
    elements = F.from_json(text, EVENT_ARRAY, STANDARD_JSON)
    objects = F.forall(elements, lambda e: e.isNotNull())
    return F.when(_is_one_array(text) & objects, elements)


@F.udf(returnType=RECORD_ARRAY, useArrow=False)
def _element_texts(text: str | None) -> list[str] | None:
    """The exact text of each element of a JSON array."""
    if text is None:
        return None
    decoder = json.JSONDecoder(parse_int=len, parse_float=len, strict=False)
    space = json.decoder.WHITESPACE
    found, at = [], space.match(text, text.index("[") + 1).end()
    while text[at] != "]":
        _, end = decoder.raw_decode(text, at)
        found.append(text[at:end])
        at = space.match(text, end).end()
        if text[at] == ",":
            at = space.match(text, at + 1).end()
    return found


def read_event_files(log_files: DataFrame) -> DataFrame:
    """Every element of every valid landing file, re-deliveries included, with its exact text.

    No built-in function tells where an element stands in its file, so a Python
    function cuts each valid file once."""
    text = stripped_content()
    valid = log_files.select("file_name", F.when(_events(text).isNotNull(), text).alias("_text"))
    records = valid.select("file_name", _element_texts("_text").alias("_r"))
    return records.select("file_name", F.posexplode("_r").alias("file_pos", "record")).select(
        "file_name", F.col("file_pos").cast("int"), "record"
    )


def _flat(e: str) -> list[Column]:
    def f(path: str, name: str) -> Column:
        return F.col(f"{e}.{path}").alias(name)

    return [
        f("timestamp", "timestamp"), f("ApiTypeId", "ApiTypeId"), f("HandId", "HandId"),
        f("Progress.Phase", "Phase"), f("Progress.NextActionSeat", "NextActionSeat"),
        f("Progress.Pot", "Pot"), f("ActionType", "ActionType"), f("Chip", "Chip"),
        f("BetChip", "BetChip"), f("SeatIndex", "SeatIndex"), f("Game.ButtonSeat", "ButtonSeat"),
        f("Game.SmallBlindSeat", "SmallBlindSeat"), f("Game.BigBlindSeat", "BigBlindSeat"),
        f("Game.SmallBlind", "SmallBlind"), f("Game.BigBlind", "BigBlind"), f("Game.Ante", "Ante"),
        f("Game.CurrentBlindLv", "CurrentBlindLv"),
        f("Game.NextBlindUnixSeconds", "NextBlindUnixSeconds"), f("SeatUserIds", "SeatUserIds"),
        f("Player.HoleCards", "HoleCards"), f("CommunityCards", "CommunityCards"),
        f("Results", "Results"),
    ]


def parse_events(log_files: DataFrame) -> DataFrame:
    """Typed, flattened columns of every element of every valid file (re-deliveries included)."""
    parsed = log_files.select("file_name", _events(stripped_content()).alias("_e"))
    return parsed.select("file_name", F.posexplode("_e").alias("file_pos", "e")).select(
        "file_name", F.col("file_pos").cast("int"), *_flat("e")
    )


def folder_events(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's event files as a typed source: parsed events with their time and type name.

    Each call lists the folder anew, so files that landed since show up."""
    events = parse_events(read_landing_folder(spark, folder))
    named = {"timestamp": event_time().alias("event_timestamp"), "ApiTypeId": event_type_name().alias("ApiType")}
    return events.select(*[c for name in events.columns for c in (name, named.get(name)) if c is not None])


def audit_columns(log_files: DataFrame) -> DataFrame:
    """Per file: stripped content digest, validity, record count, status and the
    original of a re-delivery.

    The earliest file of each digest comes from a small aggregate over
    (digest, landed_at, file_name) that combines map-side, joined back on the
    digest, so many copies of one file never meet in a single task."""
    text = stripped_content()
    files = log_files.select(
        "file_name",
        "landed_at",
        F.sha2(text, 256).alias("_digest"),
        F.array_size(_events(text)).alias("_records"),
    )
    firsts = files.groupBy("_digest").agg(
        F.min(F.struct("landed_at", "file_name")).getField("file_name").alias("_first")
    )
    valid = F.col("_records").isNotNull()
    repeat = F.col("_first") != F.col("file_name")
    return files.join(firsts, "_digest").select(
        "file_name",
        "landed_at",
        "_digest",
        F.when(~valid, "invalid").when(repeat, "redelivery").otherwise("ok").alias("status"),
        F.col("_records").cast("int").alias("records"),
        F.when(valid & repeat, F.col("_first")).alias("original_file"),
    )


def landing_file_audit(log_files: DataFrame) -> DataFrame:
    """Each landing file as 'ok', 'invalid' or 'redelivery', with its record count."""
    return audit_columns(log_files).select("file_name", "landed_at", "status", "records", "original_file")


def quarantine(audited: DataFrame) -> DataFrame:
    """Invalid files with the reason they were refused; they have no single position at fault."""
    return audited.where(F.col("status") == "invalid").select(
        "file_name", F.lit(None).cast("int").alias("file_pos"), "landed_at",
        F.lit("not a JSON array of objects").alias("reason"),
    )


def incomplete(events: DataFrame) -> DataFrame:
    """Event rows that belong to no recorder's stream, with the first field they lack."""
    lacks = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in REQUIRED_COLUMNS])
    return events.select(F.col("source_file").alias("file_name"), "file_pos", "landed_at", lacks.alias("reason")).where(
        "reason IS NOT NULL"
    )


def events_of_files(files: DataFrame) -> DataFrame:
    """Event rows shaped like the landed log, from (file_name, landed_at, content) rows."""
    parsed = files.select("file_name", "landed_at", _events(stripped_content()).alias("_e"))
    rows = parsed.select("file_name", "landed_at", F.posexplode("_e").alias("file_pos", "e"))
    return rows.select(
        F.regexp_extract("file_name", "rec/(\\d+)", 1).cast("long").alias("recorder_id"),
        F.col("file_name").alias("source_file"),
        F.col("file_pos").cast("int").alias("file_pos"),
        "landed_at",
        *[F.col(f"e.{name}").alias(name) for name in LOG_COLUMNS[4:]],
    )


def ingest_event_files(log_files: DataFrame) -> DataFrame:
    """Event rows of every valid, first-delivered landing file."""
    repeats = audit_columns(log_files).where(F.col("status") == "redelivery").select("file_name")
    return events_of_files(log_files.join(repeats, "file_name", "left_anti"))
