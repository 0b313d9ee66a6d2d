"""Corpus jobs over the tables of one folder; each takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handlog.llm import clustering, decontaminate, embeddings, language, lines, packing, perplexity, toxicity, urls
from handlog.llm import codes as compression
from handlog.llm import near_duplicates as minhash
from handlog.llm.pseudonyms import pseudonymised
from handlog.sources.hand_log import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, with a digest of the items found."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def _fold(n: int) -> Column:
    """Which of n fixed parts a document belongs to, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(-1))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(docs.where(F.col("doc_id").isNotNull() & (_fold(4) != 2)))
    found = language.identify(docs, *model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences, with a checksum of each piece."""
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    found = packing.pack(read_table(spark, folder, "documents"), tokenizer)
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its toxic passages, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    found = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(_fold(5) > 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "passages")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, one row per vector."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


def own_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand all over its site."""
    return lines.drop_boilerplate(read_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good."""
    labels = read_table(spark, folder, "labels")
    return perplexity.quality(read_table(spark, folder, "documents"), labels.where("quality = 1"))


def pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms.

    The key comes from the session's setting handlog.pseudonym.key; without one,
    a fixed key makes trial runs repeatable.
    """
    key = spark.conf.get("handlog.pseudonym.key", "trial")
    return pseudonymised(read_table(spark, folder, "documents"), key)


def _digest(numbers: np.ndarray) -> str:
    """SHA-256 of the numbers, in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with how tight its cluster and the whole clustering are."""
    found, centroids = clustering.clusters(read_table(spark, folder, "embeddings"))
    tight = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)"))).collect())
    sizes = {k: int(total) for k, total in tight.items()}
    rows = [(k, sizes[k], sum(sizes.values()), _digest(centroids[k])) for k in sizes]
    of_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's short code, with its error and that of all embeddings of its label."""
    found, books = compression.codes(read_table(spark, folder, "embeddings"))
    errors = found.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return found.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256")
    )


#: Which hosts and sections are wanted, as decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL alone: by rule, or by what the rules say of URLs like it."""
    return urls.url_verdicts(read_table(spark, folder, "pages"), URL_RULES)
