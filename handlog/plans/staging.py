"""Tables written once and read back, for results that several later steps use.

A stored table cuts the lineage: when an executor is lost, later steps read the
files again instead of recomputing everything before them. The folder must be
one that every executor and the driver reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder in the warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch").rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new scratch path and read back from it."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt out by the keys as ``stored_by`` stores them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def stored_by(df: DataFrame, name: str, *keys: str, path: str | None = None, dealt: bool = False) -> DataFrame:
    """The same rows, stored in buckets of the keys, so that joining and grouping by them shuffles nothing.

    ``dealt`` says that the rows come from such a table and still lie by the keys, so they need no shuffle.
    Spark takes bucketed tables through its catalog only; the entry made for that is dropped again at once."""
    spark, buckets = df.sparkSession, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Else Spark shuffles such tables again where they are joined by the keys and further columns.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    # Else Spark sorts the rows of each task by their bucket before it writes them, though they have only one.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    table = f"{name}_{uuid.uuid4().hex}"
    rows = df if dealt else dealt_by(df, *keys)
    target = rows.write.bucketBy(buckets, *keys).format("parquet").option("compression", "zstd")
    target.option("path", path or scratch_path(spark, name)).saveAsTable(table)
    rows = spark.read.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows
