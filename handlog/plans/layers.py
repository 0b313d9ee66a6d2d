"""Building the nine derived tables in their layers.

Tables are built in dependency order and each is stored as Parquet; later tables
read the stored earlier ones. The write cuts the lineage, so a lost executor
recomputes at most one layer.

Every build goes to a new folder. Once all nine tables are there, one small file
names that build as the current version, and readers go by the latest such file.
So they see either the old tables or the new ones, never a mix, and a build that
fails changes nothing. Earlier builds are left for a retention rule to expire, as
queries may still be reading them.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handlog.operators.actions import player_actions
from handlog.operators.hands import hands
from handlog.operators.players import player_hands, player_streets
from handlog.operators.results import hand_results
from handlog.operators.sessionize import hand_events
from handlog.operators.stats import player_stat_inputs, player_stats
from handlog.operators.streets import hand_streets
from handlog.operators.summary import hand_summary
from handlog.plans.staging import dealt_by, scratch_root, stored_by

STAGING, INTERMEDIATE, MART = "staging", "intermediate", "mart"

# Table name -> layer, in build order.
LAYERS = {
    "hand_events": STAGING,
    "hand_results": STAGING,
    "hands": STAGING,
    "player_actions": STAGING,
    "hand_streets": INTERMEDIATE,
    "hand_summary": INTERMEDIATE,
    "player_streets": INTERMEDIATE,
    "player_hands": INTERMEDIATE,
    "player_stats": MART,
}


#: Tables that later ones join and group by hand_id; they are stored in buckets of it.
BY_HAND = ("hand_results", "hands", "player_actions", "player_streets", "player_hands")


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tables_root(spark: SparkSession, folder: str) -> str:
    """Where the derived tables of a folder are kept unless told otherwise: always the same place for the same folder."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{scratch_root(spark)}/tables/{name}"


@dataclass
class LayeredTables:
    """The stored tables of one build."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{LAYERS[table]}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.read(spark, t) for t in LAYERS}


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """The finished builds under ``root``; none where nothing was built yet."""
    schema = "version long, build string"
    try:
        return spark.read.schema(schema).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_tables(spark: SparkSession, root: str) -> LayeredTables | None:
    """The tables of the latest finished build under ``root``, if there is one."""
    last = _versions(spark, root).orderBy(F.desc("version"), "build").first()
    return LayeredTables(f"{root}/builds/{last['build']}") if last else None


def build_layers(spark: SparkSession, log: DataFrame, root: str) -> LayeredTables:
    """Build and store all nine tables, and make them the current version under ``root``."""
    root = root.rstrip("/")
    build = uuid.uuid4().hex
    out = LayeredTables(f"{root}/builds/{build}")

    def stored(table: str, df: DataFrame) -> DataFrame:
        if table in BY_HAND:
            return stored_by(df, table, "hand_id", path=out.path(table))
        df.write.option("compression", "zstd").parquet(out.path(table))
        return out.read(spark, table)

    events = stored("hand_events", hand_events(log))
    results = stored("hand_results", hand_results(log))
    # Dealt by hand id, events are grouped into hands and actions, and these are stored, after a single shuffle.
    known = dealt_by(events.where("hand_id IS NOT NULL"), "hand_id")
    hand_rows = stored("hands", hands(known))
    actions = stored("player_actions", player_actions(known))
    stored("hand_streets", hand_streets(events, actions))
    stored("hand_summary", hand_summary(hand_rows, actions, results))
    streets = stored("player_streets", player_streets(actions))
    per_hand = stored("player_hands", player_hands(hand_rows, actions, results))
    stored("player_stats", player_stats(player_stat_inputs(streets, per_hand, hand_rows)))

    last = _versions(spark, root).agg(F.max("version")).first()[0]
    switch = spark.createDataFrame([((last or 0) + 1, build)], "version long, build string")
    switch.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return out


def layer_counts(spark: SparkSession, tables: LayeredTables) -> DataFrame:
    """table_name, layer, rows of every stored table."""
    parts = [
        tables.read(spark, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(layer).alias("layer"), "rows"
        )
        for t, layer in LAYERS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_layers(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Build, store and count the nine tables; they replace the earlier version under ``root`` at once."""
    return layer_counts(spark, build_layers(spark, log, root))
