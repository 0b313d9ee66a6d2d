"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table that is stored and
read again as the next stage's documents. All but the last return the columns
of `documents`; what a stage rejects is gone for the later ones. Empty tables give
empty results. NULL and empty texts that reach a stage after the first stay as they
are, and are packed as an end mark alone. Further columns are carried along,
whatever their names, up to the last stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handlog.llm import language, packing
from handlog.llm.decontaminate import contamination
from handlog.llm.lines import drop_boilerplate
from handlog.llm.near_duplicates import near_duplicates
from handlog.plans.staging import stored
from handlog.sources.hand_log import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among the rejected; those without an id stay."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without letters go, NULL included.

    Where no document is labelled, no language can be told from another, and all stay.
    """
    languages, log_odds = language.learn(docs)
    if not languages:
        return docs
    found = language.identify(docs, languages, log_odds)
    return _without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their site's boilerplate lines.

    A document that would lose all its text stays whole: it may be one that the
    site has many copies of, and the next stage keeps one of those.
    """
    cleaned = drop_boilerplate(docs.withColumn("whole", F.col("text")))
    text = F.when(F.col("text").rlike(r"\S"), F.col("text")).otherwise(F.col("whole"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose shingles overlap by four fifths or more."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return _without(docs, contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack(docs, (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text())


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
