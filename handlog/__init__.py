"""Hold'em hand-history analytics on Spark.

Raw game-client event logs (one JSON record per game event) are rebuilt into
hands, actions, results and streets, rolled up into per-player statistics, and
checked against declarative data-quality rules. Every job is a DataFrame
transformation: Catalyst plans it, and the work is spread by recorder, time
bucket, hand and player keys rather than funnelled through one partition.

Subpackages:

- ``sources``   -- reading the landed event log and raw landing files
- ``operators`` -- the table builders (sessionization, hands, actions, ...)
- ``functions`` -- Column-level helpers (card labels, code names, ratios)
- ``plans``     -- multi-table builds such as writing all layers
- ``streaming`` -- incremental ingestion with Structured Streaming
"""

from handlog.schema import EVENT_SCHEMA, GAMEPLAY_TYPES

__all__ = ["EVENT_SCHEMA", "GAMEPLAY_TYPES"]
