"""Hand sessionization: rebuilding hands from each recorder's ordered event stream.

Only the result event of a hand carries its id, so hands are recovered from
event order: every deal (303) opens a hand, and the running count of deals in a
recorder's stream numbers its hands (``hand_sequence``).

A running count over a whole recorder would put that recorder in one task, and
one recorder can hold a large share of all rows. Instead the stream is cut into
time buckets (default one hour), and buckets that hold very many rows are cut
further, at quantiles of their own rows:

1. Rows are hash-partitioned by (recorder_id, bucket) and sorted in stream
   order, (timestamp, source_file, file_pos). Copies of a landed record then lie
   side by side and are dropped.
2. A running deal count, and the previous and next events, are taken inside
   each bucket.
3. A small per-bucket table (deal count, first and last event) gets an
   exclusive running sum over the recorder's buckets; joined back, it turns
   the in-bucket count into the stream-wide hand number and supplies the
   neighbours of each bucket's edge rows.

Hand-level values (validity, backfilled id) are first taken of the part of a hand
that lies in one bucket, from the few columns they need. Parts of one hand are
merged, and every bucket gets the list of its hands' values. The full rows of the
log meet that list where they already are, so they are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handlog.functions.codes import event_type_name
from handlog.functions.time import event_time, whole_seconds
from handlog.plans.staging import stored
from handlog.schema import ACTION, DEAL, GAMEPLAY_TYPES, RESULT, STREAM_ORDER

HOUR_MS = 3_600_000
MAX_ACTION_GAP_SECONDS = 20
_EVENT_KEY = ["source_file", "file_pos"]

#: What the work is dealt by. A bucket with more rows than this is cut into slices.
BUCKET = ["recorder_id", "_bucket"]
BUCKET_ROWS = 1_000_000
SLICES = 1 << 20
#: Larger logs are dealt out to tasks of about so many rows. Narrow rows shrink so much in a shuffle
#: that tasks of equal bytes would have to sort many millions of them.
DEALT_ROWS, TASK_ROWS = 10_000_000, 500_000

# Columns of the staged hand_events table, in order.
HAND_EVENT_COLUMNS = [
    "recorder_id", "source_file", "file_pos", "event_timestamp", "ApiTypeId", "ApiType",
    "hand_sequence", "is_hand_start", "is_hand_end", "hand_id", "has_invalid_interval",
    "max_action_interval", "Phase", "ActionType", "BetChip", "Pot", "Chip", "SeatUserIds",
    "SeatIndex", "NextActionSeat", "ButtonSeat", "SmallBlindSeat", "BigBlindSeat",
    "SmallBlind", "BigBlind", "Ante", "CurrentBlindLv", "NextBlindUnixSeconds", "HoleCards",
    "CommunityCards", "Results",
]


def gameplay_filter(log: DataFrame) -> DataFrame:
    """Deal, action, street-deal and result events; other codes and NULL are noise."""
    return log.where(F.col("ApiTypeId").isin(*GAMEPLAY_TYPES))


def gameplay_events(log: DataFrame) -> DataFrame:
    """One row per distinct gameplay record: recorder_id, source_file, file_pos, timestamp, ApiTypeId."""
    cols = ["recorder_id", "source_file", "file_pos", "timestamp", "ApiTypeId"]
    return gameplay_filter(log).select(*cols).dropDuplicates(_EVENT_KEY)


# Columns the sequencing itself reads.
_SEQUENCE_COLUMNS = ["recorder_id", "source_file", "file_pos", "timestamp", "ApiTypeId", "HandId"]


def bucketed(log: DataFrame, bucket_ms: int = HOUR_MS, most: int = BUCKET_ROWS) -> DataFrame:
    """Gameplay events with `_bucket`, a number that follows the order of a recorder's stream."""
    # Non-nullable, so that joins on it infer no filter of their own.
    start = F.coalesce(F.floor(F.col("timestamp") / F.lit(bucket_ms)).cast("long"), F.lit(-1))
    events = gameplay_filter(log).withColumn("_bucket", start * F.lit(SLICES))
    # Parquet files know their number of rows, so for small logs nothing is read.
    total = log.count()
    if total <= most:
        return events
    if total > DEALT_ROWS:
        tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return _dealt(events, most).repartition(max(tasks, -(-total // TASK_ROWS)), *BUCKET)
    return _dealt(events, most)


def _dealt(events: DataFrame, most: int) -> DataFrame:
    """The events, with buckets of more rows than ``most`` cut into slices."""
    sizes = events.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
    rows = sizes.agg(F.sum("_rows")).first()[0]
    return _sliced(events, stored(sizes.select(*BUCKET), "crowded-buckets"), -(-rows // most)) if rows else events


def _sliced(events: DataFrame, crowded: DataFrame, slices: int) -> DataFrame:
    """The events, with those of crowded buckets in slices of equal size.

    Copies go first, as very many of one record could not be cut. Spark finds the
    cuts by sampling; they are stored, so that every use of them is the same."""
    apart = events.join(crowded, BUCKET, "left_semi").distinct()
    order = [*BUCKET, *STREAM_ORDER]
    cut = apart.select(*order).repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id() % SLICES)
    places = stored(cut, "bucket-slices").select(*_EVENT_KEY, "_slice")
    apart = apart.join(places, _EVENT_KEY).withColumn("_bucket", F.col("_bucket") + F.col("_slice")).drop("_slice")
    return events.join(crowded, BUCKET, "left_anti").unionByName(apart)


def counted(events: DataFrame) -> DataFrame:
    """Each record once, with `_here`: the deals at or before it in its bucket."""
    in_bucket = Window.partitionBy(*BUCKET).orderBy(*STREAM_ORDER)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = (F.lag("source_file").over(in_bucket) == F.col("source_file")) & (
        F.lag("file_pos").over(in_bucket) == F.col("file_pos")
    )
    once = events.withColumn("_again", F.coalesce(again, F.lit(False))).where("not _again").drop("_again")
    return once.withColumn("_here", F.sum((F.col("ApiTypeId") == DEAL).cast("long")).over(running))


def sequence_events(
    log: DataFrame, bucket_ms: int = HOUR_MS, payload: list[str] | None = None, most: int = BUCKET_ROWS
) -> DataFrame:
    """Distinct gameplay events of every recorder stream, numbered into hands.

    Adds hand_sequence (deals at or before the event in its recorder's order;
    0 before the first deal), gap_seconds (whole-second gap from the previous
    gameplay event, NULL for the stream's first), prev_type, next_type and
    prev_hand_id. ``bucket_ms`` and ``most``, the rows up to which a bucket stays
    whole, only set how the work is split; the result does not depend on them.
    ``payload`` names the other columns to carry (default: all of them).
    """
    if payload is not None:
        log = log.select(*_SEQUENCE_COLUMNS, *[c for c in payload if c not in _SEQUENCE_COLUMNS])
    return _sequenced(counted(bucketed(log, bucket_ms, most))).drop("_bucket", "_here")


def _sequenced(events: DataFrame) -> DataFrame:
    """Counted events with their hand numbers in the whole stream, and their neighbours there."""
    buckets = _before_buckets(events)
    in_bucket = Window.partitionBy(*BUCKET).orderBy(*STREAM_ORDER)
    events = events.select(
        "*",
        F.lag("timestamp").over(in_bucket).alias("_prev_ts"),
        F.lag("ApiTypeId").over(in_bucket).alias("_prev_type"),
        F.lag("HandId").over(in_bucket).alias("_prev_hand_id"),
        F.lead("ApiTypeId").over(in_bucket).alias("_next_type"),
    )
    first_here = F.col("_prev_ts").isNull()
    last_here = F.col("_next_type").isNull()
    prev_ts = F.when(first_here, F.col("_before.timestamp")).otherwise(F.col("_prev_ts"))
    return (
        events.join(buckets, BUCKET)
        .withColumn("hand_sequence", F.col("_deals_before") + F.col("_here"))
        .withColumn("gap_seconds", whole_seconds("timestamp") - whole_seconds(prev_ts))
        .withColumn(
            "prev_type",
            F.when(first_here, F.col("_before.ApiTypeId")).otherwise(F.col("_prev_type")),
        )
        .withColumn(
            "next_type",
            F.when(last_here, F.col("_after.ApiTypeId")).otherwise(F.col("_next_type")),
        )
        .withColumn(
            "prev_hand_id",
            F.when(first_here, F.col("_before.HandId")).otherwise(F.col("_prev_hand_id")),
        )
        .drop("_prev_ts", "_prev_type", "_prev_hand_id", "_next_type", "_deals_before", "_before", "_after")
    )


def _before_buckets(events: DataFrame) -> DataFrame:
    """Per bucket, the deals of the recorder's earlier buckets, their last event, and the first of the later ones."""
    edge = F.struct("timestamp", "source_file", "file_pos", "ApiTypeId", "HandId")
    buckets = events.groupBy(*BUCKET).agg(
        F.max("_here").alias("_deals"), F.min(edge).alias("_first"), F.max(edge).alias("_last")
    )
    across = Window.partitionBy("recorder_id").orderBy("_bucket")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    return buckets.select(
        *BUCKET,
        F.coalesce(F.sum("_deals").over(earlier), F.lit(0)).alias("_deals_before"),
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )


def hand_sequence(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """recorder_id, source_file, file_pos, hand_sequence for every distinct gameplay event."""
    return sequence_events(log, bucket_ms, payload=[]).select(
        "recorder_id", "source_file", "file_pos", "hand_sequence"
    )


def event_gaps(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Whole-second gap since the previous gameplay event, and the neighbouring event types."""
    return sequence_events(log, bucket_ms, payload=[]).select(
        "recorder_id", "source_file", "file_pos", "gap_seconds", "prev_type", "next_type",
        "prev_hand_id",
    )


def _action_gap() -> Column:
    return F.when(F.col("ApiTypeId") == ACTION, F.col("gap_seconds"))


def _hand_aggregates(max_gap: int) -> list[Column]:
    stream_pos = F.struct(*[F.col(c) for c in STREAM_ORDER])
    return [
        F.coalesce(F.max(_action_gap()), F.lit(0)).cast("long").alias("max_action_interval"),
        F.coalesce(F.max(F.when(_action_gap() > max_gap, 1)), F.lit(0)).alias("has_invalid_interval"),
        F.min_by("HandId", F.when(F.col("HandId").isNotNull(), stream_pos)).alias("hand_id"),
        F.min(F.when(F.col("ApiTypeId") == DEAL, F.col("timestamp"))).alias("_start_ms"),
        F.count_if(F.col("ApiTypeId") == ACTION).alias("actions"),
    ]


def hand_validity(
    log: DataFrame, max_gap: int = MAX_ACTION_GAP_SECONDS, bucket_ms: int = HOUR_MS
) -> DataFrame:
    """One row per hand: has_invalid_interval (an action gap above ``max_gap``
    seconds) and max_action_interval (largest action gap, 0 if none)."""
    return (
        sequence_events(log, bucket_ms, payload=[])
        .where(F.col("hand_sequence") >= 1)
        .groupBy("recorder_id", "hand_sequence")
        .agg(*_hand_aggregates(max_gap))
        .select("recorder_id", "hand_sequence", "has_invalid_interval", "max_action_interval")
    )


def invalid_hands_report(
    log: DataFrame, max_gap: int = MAX_ACTION_GAP_SECONDS, bucket_ms: int = HOUR_MS
) -> DataFrame:
    """Hands dropped for slow actions, with id, start time, largest gap and action count."""
    return (
        sequence_events(log, bucket_ms, payload=[])
        .where(F.col("hand_sequence") >= 1)
        .groupBy("recorder_id", "hand_sequence")
        .agg(*_hand_aggregates(max_gap))
        .where(F.col("has_invalid_interval") == 1)
        .select(
            "recorder_id",
            "hand_sequence",
            event_time("_start_ms").alias("start_timestamp"),
            "hand_id",
            "max_action_interval",
            F.col("actions").cast("long").alias("actions"),
        )
    )


def _with_hand_values(log: DataFrame, max_gap: int, bucket_ms: int, most: int = BUCKET_ROWS) -> DataFrame:
    """Events of numbered hands with hand_sequence and the values of their hand."""
    events = bucketed(log, bucket_ms, most)
    # Both the buckets' and the hands' values come from the parts; stored, they are taken from the log once.
    parts = stored(hand_parts(counted(events.select(*_SEQUENCE_COLUMNS, "_bucket"))), "hand-parts")
    return with_hands(counted(events), parts, max_gap)


def hand_parts(events: DataFrame) -> DataFrame:
    """One row per bucket and hand that has events there: what these counted events tell of the hand."""
    in_bucket = Window.partitionBy(*BUCKET).orderBy(*STREAM_ORDER)
    gap = whole_seconds("timestamp") - whole_seconds(F.lag("timestamp").over(in_bucket))
    # Places are numbers, so that Spark can aggregate by hashing.
    placed = events.withColumns({"gap_seconds": gap, "_place": F.row_number().over(in_bucket)})
    opens = (F.col("_place") == 1) & (F.col("ApiTypeId") == ACTION)
    return placed.groupBy(*BUCKET, "_here").agg(
        F.max(_action_gap()).alias("gap"),
        F.min_by("HandId", F.when(F.col("HandId").isNotNull(), F.col("_place"))).alias("id"),
        F.max(F.when(opens, F.col("timestamp"))).alias("opening_action"),
        F.max("timestamp").alias("last"),
    )


def with_hands(events: DataFrame, parts: DataFrame, max_gap: int = MAX_ACTION_GAP_SECONDS) -> DataFrame:
    """Counted events with their hand's number and values, merged from its parts in all buckets."""
    buckets = parts.groupBy(*BUCKET).agg(F.max("_here").alias("_deals"), F.max("last").alias("_last"))
    across = Window.partitionBy("recorder_id").orderBy("_bucket")
    earlier = F.sum("_deals").over(across.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(*BUCKET, F.coalesce(earlier, F.lit(0)).alias("_before"), F.lag("_last").over(across).alias("_last"))
    # Only a hand that runs on from an earlier bucket can have an action first in a bucket.
    over_edge = whole_seconds("opening_action") - whole_seconds("_last")
    hand = Window.partitionBy("recorder_id", "hand_sequence")
    gap = F.coalesce(F.max(F.greatest("gap", over_edge)).over(hand), F.lit(0)).cast("long")
    values = parts.join(buckets, BUCKET).withColumn("hand_sequence", F.col("_before") + F.col("_here")).select(
        *BUCKET,
        F.struct(
            "_here",
            "hand_sequence",
            F.min(F.when(F.col("id").isNotNull(), F.struct("_bucket", "id"))).over(hand)["id"].alias("hand_id"),
            gap.alias("max_action_interval"),
            (gap > max_gap).cast("int").alias("has_invalid_interval"),
        ).alias("hand"),
    )
    hands = values.groupBy(*BUCKET).agg(F.sort_array(F.collect_list("hand")).alias("_hands"))
    # A bucket's hands lie in its list in order and without gaps.
    own = F.get("_hands", (F.col("_here") - F.col("_hands")[0]["_here"]).cast("int"))
    return events.join(hands, BUCKET).withColumn("_hand", own).select("*", "_hand.*").drop("_hand", "_hands").where("hand_sequence >= 1")


def backfill_hand_id(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Every event of a numbered hand gets the hand's first non-NULL HandId (valid or not)."""
    return _with_hand_values(log.select(*_SEQUENCE_COLUMNS), MAX_ACTION_GAP_SECONDS, bucket_ms).select(
        "recorder_id", "source_file", "file_pos", "hand_sequence", "hand_id"
    )


def hand_events(
    log: DataFrame, max_gap: int = MAX_ACTION_GAP_SECONDS, bucket_ms: int = HOUR_MS, most: int = BUCKET_ROWS
) -> DataFrame:
    """The staged event table: numbered, id-backfilled events of valid hands.

    Events before a recorder's first deal and every event of a hand with an
    action gap above ``max_gap`` seconds are dropped; unfinished hands stay,
    with a NULL hand_id. The payload is flattened from Progress, Game and Player.
    """
    return staged_columns(_with_hand_values(log, max_gap, bucket_ms, most))


def staged_columns(events: DataFrame) -> DataFrame:
    """The columns of the staged table, from events with their hands' values; invalid hands are left out."""
    return events.where(F.col("has_invalid_interval") == 0).select(
        "recorder_id",
        "source_file",
        "file_pos",
        event_time("timestamp").alias("event_timestamp"),
        "ApiTypeId",
        event_type_name("ApiTypeId").alias("ApiType"),
        "hand_sequence",
        (F.col("ApiTypeId") == DEAL).cast("int").alias("is_hand_start"),
        (F.col("ApiTypeId") == RESULT).cast("int").alias("is_hand_end"),
        "hand_id",
        F.col("has_invalid_interval").cast("int").alias("has_invalid_interval"),
        "max_action_interval",
        F.col("Progress.Phase").alias("Phase"),
        "ActionType",
        "BetChip",
        F.coalesce(F.col("Progress.Pot"), F.lit(0)).cast("long").alias("Pot"),
        "Chip",
        "SeatUserIds",
        "SeatIndex",
        F.col("Progress.NextActionSeat").alias("NextActionSeat"),
        *[
            F.col(f"Game.{c}").alias(c)
            for c in (
                "ButtonSeat", "SmallBlindSeat", "BigBlindSeat", "SmallBlind", "BigBlind", "Ante",
                "CurrentBlindLv", "NextBlindUnixSeconds",
            )
        ],
        F.col("Player.HoleCards").alias("HoleCards"),
        "CommunityCards",
        "Results",
    )
