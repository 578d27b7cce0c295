"""How CI pipelines run: failures, run times and job time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.frames import materialize
from signalyard.functions.numeric import safe_ratio
from signalyard.operators.ranking import null_safe_join, rows_below


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` for each of ``keys``, as column ``median``; the mean of the middle two for an even number.

    Equal values are counted first and then ranked across ranges, so a group of any size never lands in one task.
    """
    counts = values.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    placed = rows_below(counts, keys, [value], "_below", "_size", F.col("_n"))
    at = lambda place: F.max(F.when((F.col("_below") <= place) & (place < F.col("_below") + F.col("_n")), F.col(value)))
    middle = (at(F.floor((F.col("_size") - 1) / 2)) + at(F.floor(F.col("_size") / 2))) / 2
    return placed.groupBy(*keys).agg(middle.cast("double").alias("median"))


def ci_run_times(pipelines: DataFrame, workflows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per organization and month: pipelines, failure rate, exact median run time and the job time used.

    A pipeline runs from its first job's start to its last job's stop. Only jobs count that stopped, not before they started,
    and whose workflow and pipeline exist. Jobs are added up per workflow before anything is joined. A null
    organization or month is a group of its own.
    """
    timed = jobs.where(F.col("stopped_at") >= F.col("started_at")).groupBy("workflow_id").agg(
        F.min("started_at").alias("start"), F.max("stopped_at").alias("stop"), F.sum("duration_seconds").alias("seconds"))
    runs = timed.join(workflows.select("workflow_id", "pipeline_id").distinct(), "workflow_id").groupBy("pipeline_id").agg(
        ((F.unix_micros(F.max("stop")) - F.unix_micros(F.min("start"))) / 1e6).alias("run_seconds"), F.sum("seconds").alias("seconds"))
    keys = ["organization_id", "month"]
    rows = materialize(pipelines.select("pipeline_id", "organization_id", F.trunc("created_at", "month").alias("month"), "status")
                       .join(runs, "pipeline_id", "left"), "pipeline-runs")
    failed, succeeded = (F.count_if(F.col("status") == s) for s in ("failed", "success"))
    totals = rows.groupBy(*keys).agg(
        F.count("*").alias("pipelines"), safe_ratio(failed, failed + succeeded).alias("failure_rate"),
        F.count("run_seconds").alias("timed_pipelines"), F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("job_seconds"))
    medians = exact_medians(rows.where("run_seconds IS NOT NULL"), keys, "run_seconds")
    none = totals.where("timed_pipelines = 0").withColumn("median", F.lit(None).cast("double"))
    return null_safe_join(totals.where("timed_pipelines > 0"), medians, keys).unionByName(none).select(
        *keys, "pipelines", "failure_rate", "timed_pipelines", F.col("median").alias("median_run_seconds"), "job_seconds")
