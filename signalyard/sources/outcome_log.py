"""Validating and appending call-outcome requests to the append-only outcome log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.config import DEFAULT_CONFIG, OUTCOMES, ScoringConfig
from signalyard.schemas import OUTCOME_LOG_COLUMNS
from signalyard.session import exists


def review_requests(requests: DataFrame, scores: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """A verdict per request: id format, outcome value, note length, then whether the account was scored.

    ``requests`` has request_id, organization_id, outcome, note and is_test. The
    first failing check names the reason; the latest scored run date is stamped on
    accepted and rejected rows alike.
    """
    latest = scores.groupBy(F.col("organization_id").alias("_s_org")).agg(F.max("run_date").alias("run_date"))
    org = F.trim(F.col("organization_id"))
    note_clean = F.trim(F.regexp_replace(F.col("note"), r"\s+", " "))
    j = requests.join(latest, org == F.col("_s_org"), "left")
    reason = (F.when(~F.coalesce(org.rlike(config.org_id_pattern), F.lit(False)), "bad_id")
              .when(~F.coalesce(F.col("outcome").isin(*OUTCOMES), F.lit(False)), "bad_outcome")
              .when(F.coalesce(F.length(note_clean) > config.max_note_length, F.lit(False)), "note_too_long")
              .when(F.col("run_date").isNull(), "not_scored"))
    return j.select("request_id", "organization_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "run_date", note_clean.alias("note_clean"), "outcome", "is_test")


def appended_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcomes appended under ``root``, in the columns of the stored log; none if there was no append yet."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in OUTCOME_LOG_COLUMNS])
    path = f"{root}/new_outcomes"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def append_verdicts(verdicts: DataFrame, root: str, logged_by: str = "outcome_append") -> None:
    """Append accepted requests to the log with a new id and log time, and write rejects with their reason.

    The new id follows from the request's alone. Requests whose id is in the log already, from an earlier or stopped run, are
    left out, so a rerun adds nothing. Log rows are never edited.
    """
    spark = verdicts.sparkSession
    new_id = F.substring(F.sha2(F.concat(F.lit("outcome request "), F.col("request_id")), 256), 1, 16)
    accepted = verdicts.where(F.col("accepted")).dropDuplicates(["request_id"]).select(
        new_id.alias("outcome_id"), F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("logged_at_utc"),
        F.trim("organization_id").alias("organization_id"), F.date_format("run_date", "yyyy-MM-dd").alias("run_date"), "outcome",
        F.col("note_clean").alias("note"), F.coalesce(F.col("is_test").cast("string"), F.lit("False")).alias("is_test"), F.lit(logged_by).alias("logged_by"))
    accepted.join(appended_outcomes(spark, root), "outcome_id", "left_anti").write.mode("append").parquet(f"{root}/new_outcomes")
    rejected, path = verdicts.where(~F.col("accepted")), f"{root}/rejected_outcomes"
    if exists(spark, path):
        rejected = rejected.join(spark.read.schema(verdicts.schema).parquet(path), "request_id", "left_anti")
    rejected.write.mode("append").parquet(path)
