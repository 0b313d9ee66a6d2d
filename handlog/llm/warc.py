"""Resolving "not modified" captures of a web archive to the page they stand for.

A crawler that gets the answer 304 stores a revisit record without a payload.
Its payload is that of the latest earlier full response for the same canonical
URL, if the validators of both agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from handlog.plans.staging import stored

#: Header fields that a 304 answer may update in the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_\w+|fbclid|gclid)(=|$)"
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """The URL without scheme, `www.`, default port, fragment, tracking parameters and closing slash.

    The host is in lower case and the query's parameters are sorted.
    """
    part = lambda i: F.regexp_extract(F.trim(url), r"^(?:(?i:https?)://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", i)
    host = F.regexp_replace(F.lower(part(1)), r"^www\.|:(80|443)$", "")
    known = F.array_sort(F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(known) > 0, F.concat(F.lit("?"), F.array_join(known, "&"))).otherwise("")
    return F.concat(host, F.regexp_replace(part(2), "/+$", ""), query)


def resolve_revisits(records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per revisit record: the response it stands for, with merged headers and the payload.

    `records` has record_id, url, captured (timestamp), status (int), headers
    (map of strings) and payload; a status of 304 makes a revisit, 200 with a
    payload a full response. Columns: record_id, canonical_url, captured,
    outcome, refers_to, headers and payload. Outcomes:

    * resolved: the ETag agrees (weak or strong), or, where the revisit has
      none, the Last-Modified date;
    * changed: the validator differs;
    * unverifiable: the revisit has neither;
    * no earlier response: nothing full was captured strictly before it.

    Only resolved rows get headers and a payload: those of the response, with the
    fields updated that a 304 answer may change. Of responses captured at the
    same time the one with the greatest id counts. Header names are in lower
    case; of two that differ only in case the first counts. Records without a
    URL or time match nothing; repeated revisits are each answered; other
    columns are ignored.

    Times are cut into spans, and within a URL only one row per span is carried
    from one to the next, so a URL with very many captures is spread out.
    """
    own = records.select("record_id", "url", "captured", "status", _lower(F.col("headers")).alias("headers"), "payload")
    etag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    full = (F.col("status") == 200) & F.col("payload").isNotNull()
    response = F.struct(F.unix_micros("captured").alias("t"), "record_id", etag.alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    seen = own.where(full | (F.col("status") == 304)).select(
        "record_id",
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured",
        F.unix_micros("captured").alias("t"),
        F.floor(F.unix_micros("captured") / (span_seconds * 1_000_000)).alias("span"),
        F.when(F.col("status") == 304, F.col("headers")).alias("headers"),
        F.when(full & F.col("captured").isNotNull(), response).alias("response"),
    )
    matched = _latest_before(seen).where("headers is not null")
    theirs, mine = F.col("found"), F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    modified = F.col("headers")["last-modified"]
    outcome = (
        F.when(theirs.isNull(), "no earlier response")
        .when(mine.isNotNull(), F.when(mine.eqNullSafe(theirs["etag"]), "resolved").otherwise("changed"))
        .when(modified.isNotNull(), F.when(modified.eqNullSafe(theirs["modified"]), "resolved").otherwise("changed"))
        .otherwise("unverifiable")
    )
    # Stored without payloads, as it is read once for the resolved rows and once for the others.
    answered = stored(
        matched.select(
            "record_id", "canonical_url", "captured", outcome.alias("outcome"),
            theirs["record_id"].alias("refers_to"), F.col("headers").alias("newer"),
        ),
        "revisits",
    )
    resolved = answered.where("outcome = 'resolved'")
    needed = resolved.select("refers_to").distinct()
    # Payloads travel compressed: they are nearly all that is shuffled.
    bodies = (
        _compressed(own.where(full).select(F.col("record_id").alias("refers_to"), "headers", "payload"))
        .join(needed, "refers_to")
        .dropDuplicates(["refers_to"])
    )
    permitted = F.map_filter("newer", lambda name, _: name.isin(*PERMITTED))
    kept = F.map_filter("headers", lambda name, _: ~F.array_contains(F.map_keys(permitted), name))
    columns = ["record_id", "canonical_url", "captured", "outcome", "refers_to"]
    merged = F.map_concat(kept, permitted).alias("headers")
    whole = _decompressed(resolved.join(bodies, "refers_to").select(*columns, merged, "payload", "size"), own.schema["payload"])
    return whole.unionByName(answered.where("outcome != 'resolved'").select(*columns), allowMissingColumns=True)


def _compressed(rows: DataFrame) -> DataFrame:
    """The rows with their payload compressed, and its size in bytes before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            packed = [codec.compress(p.as_buffer(), asbytes=True) for p in batch.column("payload")]
            yield batch.set_column(batch.schema.get_field_index("payload"), "payload", pa.array(packed, type=pa.binary()))

    schema = StructType([StructField("payload", BinaryType()) if f.name == "payload" else f for f in rows.schema]).add("size", "integer")
    return rows.withColumn("size", F.octet_length("payload")).mapInArrow(run, schema)


def _decompressed(rows: DataFrame, payload: StructField) -> DataFrame:
    """The rows with their payload as it was."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            packed = zip(batch.column("payload"), batch.column("size").to_pylist())
            whole = [codec.decompress(p.as_buffer(), size, asbytes=True) for p, size in packed]
            yield batch.set_column(batch.schema.get_field_index("payload"), "payload", pa.array(whole, type=pa.binary()))

    return rows.mapInArrow(run, rows.schema).withColumn("payload", F.col("payload").cast(payload.dataType)).drop("size")


def _latest_before(seen: DataFrame) -> DataFrame:
    """The rows with `found`, the latest response of the same URL captured strictly before each."""
    within = Window.partitionBy("canonical_url", "span").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    spans = seen.where("canonical_url is not null and span is not null").groupBy("canonical_url", "span").agg(F.max("response").alias("last"))
    before = Window.partitionBy("canonical_url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("canonical_url", "span", F.max("last").over(before).alias("carried"))
    found = F.when(F.col("t").isNotNull() & F.col("canonical_url").isNotNull(), F.coalesce(F.max("response").over(within), "carried"))
    return seen.join(carried, ["canonical_url", "span"], "left").withColumn("found", found)


def _lower(headers: Column) -> Column:
    """The map with lower-case names; empty for NULL."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.filter(entries, lambda e: F.lower(e["key"]) == name)[0]["value"]
    return F.map_from_arrays(names, F.transform(names, value))
