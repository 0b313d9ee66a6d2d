"""Playing styles: players grouped by how they play, learned from their statistics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.plans.staging import stored

FEATURES = ["vpip_ratio", "pfr_ratio", "threeBet_ratio", "aggression_frequency", "went_to_showdown_ratio"]
STYLES = 4
STARTS = 8


def _scaled(player_stats: DataFrame) -> DataFrame:
    """player_id, vpip_ratio and the features at mean 0 and standard deviation 1; a constant feature is 0."""
    figures = player_stats.agg(
        *[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd"), (F.min(c) < F.max(c)).alias("varies")).alias(f"_{c}")
          for c in FEATURES]
    )
    scaled = [
        F.when(F.col(f"_{c}.varies"), (F.col(c) - F.col(f"_{c}.mean")) / F.col(f"_{c}.sd")).otherwise(0.0)
        for c in FEATURES
    ]
    # One row of figures meets every player, so this join copies five numbers, not a table.
    return player_stats.join(F.broadcast(figures)).select("player_id", "vpip_ratio", F.array(*scaled).alias("x"))


def player_styles(player_stats: DataFrame, styles: int = STYLES, starts: int = STARTS) -> DataFrame:
    """Each player's style, numbered from 1 by rising mean vpip_ratio, and distance to the style's centre.

    K-means runs from several starts and the closest fit wins. There are fewer
    styles only where fewer players differ. Players with equal features share a style."""
    players = stored(_scaled(player_stats), "scaled-players")
    different = players.select("x").distinct().limit(styles).count()
    if different > 1:
        points = players.withColumn("features", array_to_vector("x"))
        fits = (
            KMeans(k=different, seed=seed, maxIter=100, tol=1e-6, predictionCol="_group").fit(points)
            for seed in range(starts)
        )
        grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points).drop("features")
    else:
        grouped = players.withColumn("_group", F.lit(0))
    grouped = stored(grouped, "grouped-players")
    centres = grouped.groupBy("_group").agg(
        F.avg("vpip_ratio").alias("_vpip"), F.array(*[F.avg(F.col("x")[i]) for i in range(len(FEATURES))]).alias("_centre")
    )
    numbered = centres.agg(F.sort_array(F.collect_list(F.struct("_vpip", "_group", "_centre"))).alias("c")).select(
        F.posexplode("c").alias("_at", "c")
    ).select((F.col("_at") + 1).alias("style"), "c._group", "c._centre")
    squares = F.zip_with("x", "_centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))
    return grouped.join(numbered, "_group").select("player_id", "style", distance.alias("distance"))
