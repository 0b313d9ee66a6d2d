"""The landed event log and the other stored tables.

Whole files can land twice, so a (source_file, file_pos) pair may appear in
several identical rows of the log. Readers keep every row; each job decides
where to drop the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
