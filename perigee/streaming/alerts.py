"""Alerts of very close approaches as a Structured Streaming query.

Each micro-batch adds the alerts that the table does not hold yet.  The table
itself is the set of alerts raised, so a batch that is replayed after a stop, or a
response read twice, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.operators.history import close_approaches
from perigee.schemas import FEED_RESPONSES_DDL

ALERTS_DDL = (
    "neo_id string, close_approach_date string, response_id bigint, fetched_at timestamp_ntz, "
    "neo_name string, miss_distance_km double, relative_velocity_kmh double"
)


def alert_over(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Read what landed since the last call and return all alerts; ``root`` keeps them and the progress."""
    path = f"{root}/alerts"
    spark.createDataFrame([], ALERTS_DDL).write.mode("ignore").parquet(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        raised = spark.read.schema(ALERTS_DDL).parquet(path)
        new = close_approaches(batch).join(raised, ["neo_id", "close_approach_date"], "left_anti")
        new.write.mode("append").parquet(path)

    stream = spark.readStream.schema(FEED_RESPONSES_DDL).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/_alerts_progress")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(ALERTS_DDL).parquet(path)
