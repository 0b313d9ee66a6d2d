"""Dropping boilerplate lines by how common they are on their own site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.plans.staging import stored

#: Passages that a site repeats, such as licences and teasers, often stand on a few per cent of its pages only.
RATIO = 0.01


def boilerplate_lines(
    pages: DataFrame, ratio: float = RATIO, least: int = 3, host: str = "source", text: str = "text"
) -> DataFrame:
    """host, lines: hashes of the lines that stand on at least `ratio` of a host's pages.

    A line counts once a page, without the white space around it; blank lines
    don't count, and lines on fewer than `least` pages are never boilerplate. A
    host has at most (its average number of distinct lines) / `ratio` such
    lines, so the list stays short however large the host is. Pages without a
    host form a site of their own.
    """
    rows = pages.select(F.col(host).alias("host"), F.array_distinct(_hashes(F.col(text))).alias("lines"))
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")).withColumnRenamed("host", "site")
    lines = rows.select("host", F.explode("lines").alias("line")).where("line is not null")
    common = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return (
        common.join(totals, F.col("host").eqNullSafe(F.col("site")))
        .where(F.col("n") >= ratio * F.col("n_pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame, ratio: float = RATIO, least: int = 3, host: str = "source", text: str = "text"
) -> DataFrame:
    """The same rows and columns, with the boilerplate lines taken out of the text.

    Other lines stay as they are and in order. A NULL text stays NULL; a text
    of boilerplate alone becomes empty. Repeated rows count as pages of their own.
    """
    # Stored first, so that Spark knows how short the list is before it deals out the pages.
    listed = stored(boilerplate_lines(pages, ratio, least, host, text), "boilerplate")
    listed = listed.select(F.col("host").alias("__site"), F.col("lines").alias("__boilerplate"))
    split = F.split(F.col(text), "\n", -1)
    kept = F.filter(split, lambda line: ~F.array_contains("__boilerplate", F.coalesce(_hash(line), F.lit(0).cast("long"))))
    cleaned = F.when(F.col("__boilerplate").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return (
        pages.join(listed, F.col(host).eqNullSafe(F.col("__site")), "left")
        .withColumn(text, cleaned)
        .select(*pages.columns)
    )


def _hash(line: Column) -> Column:
    """A hash of the line without outer white space; NULL for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def _hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), _hash)
