"""The weekly refresh, mart publishing and resumable backfills of past run dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.operators import activation as A
from signalyard.operators import quality as Q
from signalyard.plans.build import ScoreBuild
from signalyard.session import exists
from signalyard.sources import ingest
from signalyard.sources.marts import publish, publish_marts, read_published
from signalyard.sources.outcome_log import appended_outcomes

REFRESH_COLUMNS = ["organization_id", "run_date", "plan_type", "n_users", "pipelines_run", "usage_score",
                   "buying_score", "intent_score", "usage_pct_rank", "buying_pct_rank", "quadrant", "is_pqa",
                   "contact_user_id"]


def serving_marts(build: ScoreBuild) -> dict[str, tuple[DataFrame, bool]]:
    """The five serving marts and whether each is partitioned by run date."""
    return {
        "org_intent_scores": (build.org_scores, True),
        "user_intent_scores": (build.user_scores, True),
        "signal_reasons": (build.signal_reasons, True),
        "org_outcomes": (build.org_outcomes, True),
        "clean_events": (build.clean_events, False),
    }


def mart_export(build: ScoreBuild, root: str, report: DataFrame | None = None) -> DataFrame:
    """Publish the five marts under ``root`` and return their counts read back.

    With a quality ``report`` that has an error nothing is published, and the result is empty: what was published before stays.
    """
    blocked = report is not None and not report.where(F.col("status") == "error").isEmpty()
    return publish_marts(build.spark, {} if blocked else serving_marts(build), root)


class RefreshBlocked(RuntimeError):
    """A data-quality check failed with status error; nothing was published."""


def weekly_refresh(spark: SparkSession, folder: str, out_root: str, config: ScoringConfig = DEFAULT_CONFIG,
                   block_on_error: bool = True) -> tuple[DataFrame, DataFrame, bool]:
    """Load, stage, clean, score, explain, review, check quality and publish the marts.

    Outcomes that were appended under ``out_root`` since the stored log was written count like stored ones.

    Returns (organization scores, quality report, published). When a check has
    status error nothing is published and ``published`` is False; warnings do not
    block. Publishing replaces only the run dates being scored, so rerunning or
    resuming gives the same files as one clean run.
    """
    from signalyard.plans import jobs  # the check catalogue lives with the jobs

    ingest.raw_ingest(spark, folder, out_root).collect()
    ingest.load_outcome_log(spark, f"{folder.rstrip('/')}/pqa_outcomes.parquet", out_root)
    ingest.validate_rulebook(ScoreBuild.open(spark, folder, config).weights)
    build = ScoreBuild.open(spark, folder, config).with_more_outcomes(appended_outcomes(spark, out_root))
    report = Q.quality_report(jobs.quality_checks(build))
    report = publish(report, f"{out_root.rstrip('/')}/quality_report")
    errors = report.where(F.col("status") == "error").count()
    published = not (errors and block_on_error)
    if published:
        marts = serving_marts(build)
        marts["crm_accounts"] = (A.crm_accounts(build.org_scores, build.signal_reasons, config), False)
        marts["product_users"] = (A.product_users(build.user_scores, build.org_scores), False)
        publish_marts(spark, marts, f"{out_root.rstrip('/')}/marts").collect()
    return build.org_scores.select(*REFRESH_COLUMNS), report, published


def _finished_dates(spark: SparkSession, root: str) -> set[dt.date]:
    path = f"{root.rstrip('/')}/_finished"
    return {r["run_date"] for r in spark.read.parquet(path).select("run_date").collect()} if exists(spark, path) else set()


def score_backfill(spark: SparkSession, folder: str, root: str, run_dates: Sequence[dt.date],
                   config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score many run dates in one job, resumable: finished dates are skipped, each date is its own partition.

    Dates never influence one another (windows and ranks are per run date), so one
    multi-date job equals scoring each date alone. After the marts of the pending
    dates are written, each date is recorded in ``root/_finished``; a rerun after a
    stop completes the missing dates and rewrites no finished one.
    """
    wanted = sorted(set(run_dates))
    done = _finished_dates(spark, root)
    pending = [d for d in wanted if d not in done]
    if pending:
        build = ScoreBuild.open(spark, folder, config.with_run_dates(pending))
        marts = {k: v for k, v in serving_marts(build).items() if v[1]}
        publish_marts(spark, marts, root).collect()
        spark.createDataFrame([(d,) for d in pending], T.StructType([T.StructField("run_date", T.DateType())])) \
            .write.mode("append").parquet(f"{root.rstrip('/')}/_finished")
    dates = F.col("run_date").isin(*wanted)
    org, users, reasons = (read_published(spark, f"{root.rstrip('/')}/{name}", by_date=True).where(dates)
                           for name in ("org_intent_scores", "user_intent_scores", "signal_reasons"))
    o = org.groupBy("run_date").agg(F.count(F.lit(1)).cast("long").alias("eligible_orgs"),
                                    F.count_if("is_pqa").cast("long").alias("pqa_orgs"))
    u = users.groupBy("run_date").agg(F.count_if("is_contact").cast("long").alias("contacts"))
    r = reasons.groupBy("run_date").agg(F.count_if("is_reason").cast("long").alias("reasons"))
    frame = spark.createDataFrame([(d,) for d in wanted], T.StructType([T.StructField("run_date", T.DateType())]))
    zero = F.lit(0).cast("long")
    return frame.join(o, "run_date", "left").join(u, "run_date", "left").join(r, "run_date", "left").select(
        "run_date", *[F.coalesce(c, zero).alias(c) for c in ("eligible_orgs", "pqa_orgs", "contacts", "reasons")])
