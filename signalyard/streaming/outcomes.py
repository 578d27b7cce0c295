"""Keep the latest real call outcome per organization and run date as the outcome log grows.

A streaming aggregation: the state holds one row per (organization, run date), so it
is bounded by the accounts scored, not by the log. The latest outcome is a ``max``
over (log time, id, outcome), which does not depend on arrival order or batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import cleaning as C
from signalyard.operators import scoring as B
from signalyard.schemas import TABLE_SCHEMAS
from signalyard.sources.marts import publish as publish_table
from signalyard.sources.marts import read_published
from signalyard.streaming.clean_events import BATCH_BYTES


def latest_outcomes_query(log_stream: DataFrame) -> DataFrame:
    """The streaming aggregate over a stream of raw outcome-log rows."""
    return B.latest_real_outcomes(C.stage_outcomes(log_stream))


def run_latest_outcomes_stream(spark: SparkSession, log_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process all outcome-log files available now and return the maintained table.

    Each batch publishes the whole table, so small files share one.
    """
    stream = (spark.readStream.schema(TABLE_SCHEMAS["pqa_outcomes"])
              .option("maxBytesPerTrigger", batch_bytes).parquet(log_path))
    out = f"{root}/latest_outcomes"

    def publish(batch: DataFrame, _: int) -> None:
        publish_table(batch, out)

    query = (latest_outcomes_query(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_published(spark, out).select("organization_id", "run_date", "outcome", "outcome_logged_at_utc",
                                          "n_times_logged")
