"""Keep the clean event log current as event deliveries stream in.

A batch of deliveries is appended to a log, so it costs what it brings, however long the history is, and no state has to be
kept for each event. When the table is brought up to date, a copy of an event in the log replaces another only if it is better by
the same order as in a batch run. So the split into batches does not matter, and a batch that is repeated after a failure changes
nothing.

Occurrence numbers depend on all events of a user, and one late event can change many of them. They are therefore given
once, when the table is brought up to date with the log, and not in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.functions.frames import materialize
from signalyard.operators import cleaning as C
from signalyard.schemas import TABLE_SCHEMAS
from signalyard.sources.marts import publish

#: How much a batch takes in. Every batch is planned and committed on its own, so many small files share one.
BATCH_BYTES = 4 << 30


def follow_deliveries(spark: SparkSession, events_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Take in every delivered event file that ``root`` has not seen yet."""
    deliveries = (spark.readStream.schema(TABLE_SCHEMAS["product_events"])
                  .option("maxBytesPerTrigger", batch_bytes).parquet(events_path))
    query = (deliveries.select(*C.EVENT_COLUMNS).writeStream
             .foreachBatch(lambda delivered, _: delivered.write.mode("append").parquet(f"{root}/events"))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def run_clean_events_stream(spark: SparkSession, events_path: str, users: DataFrame, root: str,
                            config: ScoringConfig = DEFAULT_CONFIG, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in all new deliveries, then bring the clean event table under ``root`` up to date and return it.

    A run that was stopped goes on where it was. The table equals the one that a batch run makes of all deliveries.
    """
    follow_deliveries(spark, events_path, root, batch_bytes)
    log = spark.read.schema(TABLE_SCHEMAS["product_events"]).parquet(f"{root}/events")
    staged = materialize(C.stage_stored_events(log), "streamed-events")
    return publish(C.clean_events(C.flag_events(staged, users, config)), f"{root}/clean_events")
