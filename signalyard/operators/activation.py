"""Sync-ready tables for the CRM and the product-analytics tool, cohorts and call tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, QUADRANT_LABELS, ScoringConfig
from signalyard.functions.numeric import round_half_away


def latest_scored(scores: DataFrame) -> DataFrame:
    """Rows of the latest run date that has scores (a one-row broadcast semi join)."""
    latest = scores.agg(F.max("run_date").alias("_latest"))
    return scores.join(F.broadcast(latest), F.col("run_date") == F.col("_latest"), "inner").drop("_latest")


def ordered_reasons(reasons: DataFrame) -> DataFrame:
    """Per organization and run date: reason texts and signals ordered by reason rank.

    An organization has at most ``max_reasons`` reasons, so the collected arrays are
    bounded by the rulebook.
    """
    picked = reasons.where(F.col("is_reason"))
    return picked.groupBy("organization_id", "run_date").agg(
        F.sort_array(F.collect_list(F.struct("reason_rank", "reason_text", "signal"))).alias("_r")).select(
        "organization_id", "run_date",
        F.transform("_r", lambda x: x["reason_text"]).alias("reasons"),
        F.transform("_r", lambda x: x["signal"]).alias("reason_signals"))


def crm_accounts(scores: DataFrame, reasons: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """CRM account fields of the latest run: status label, rounded score, percentiles, three reasons."""
    latest = latest_scored(scores)
    pivot = reasons.where(F.col("is_reason")).groupBy(
        F.col("organization_id").alias("_r_org"), F.col("run_date").alias("_r_date")).agg(
        *[F.max(F.when(F.col("reason_rank") == k, F.col("reason_text"))).alias(f"reason_{k}") for k in (1, 2, 3)])
    j = latest.join(pivot, (F.col("organization_id") == F.col("_r_org")) & (F.col("run_date") == F.col("_r_date")),
                    "left")
    label = F.create_map(*[x for k, v in QUADRANT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return j.select(
        "organization_id", label[F.col("quadrant")].alias("pqa_status"), "is_pqa",
        round_half_away(F.col("intent_score"), 2).alias("intent_score"),
        round_half_away(F.col("usage_pct_rank") * 100.0, 0).cast("int").alias("usage_beats_pct"),
        round_half_away(F.col("buying_pct_rank") * 100.0, 0).cast("int").alias("buying_beats_pct"),
        "reason_1", "reason_2", "reason_3", "contact_user_id", "plan_type", "n_users", "run_date",
        F.lit(config.score_label).alias("score_label"),
    )


def product_users(user_scores: DataFrame, scores: DataFrame) -> DataFrame:
    """Users of organizations scored on the latest run, with the box, plan and PQA-contact flag."""
    latest_orgs = latest_scored(scores).select(
        F.col("organization_id").alias("_o_org"), F.col("run_date").alias("_o_date"), "quadrant", "is_pqa",
        "plan_type", "contact_user_id")
    j = user_scores.join(latest_orgs, (F.col("organization_id") == F.col("_o_org"))
                         & (F.col("run_date") == F.col("_o_date")), "inner")
    return j.select(
        "user_id", "organization_id", F.col("quadrant").alias("revenue_box"), F.col("is_pqa").alias("org_is_pqa"),
        F.coalesce((F.col("user_id") == F.col("contact_user_id")) & F.col("is_pqa"), F.lit(False))
        .alias("is_pqa_contact"),
        "plan_type", F.col("run_date").alias("revenue_box_as_of"),
    )


def assign_cohorts(users: DataFrame) -> DataFrame:
    """One of six disjoint activation cohorts per synced user; the first matching rule wins."""
    box = F.col("revenue_box")
    cohort = (F.when(F.col("is_pqa_contact"), "pqa_contact")
              .when(box == "pqa", "pqa_team")
              .when((box == "heavy_user") & F.coalesce(F.col("plan_type") == "free", F.lit(False)), "heavy_user_free")
              .when(box == "heavy_user", "heavy_user_paid")
              .when(box == "tyre_kicker", "tyre_kicker")
              .otherwise("not_now"))
    return users.select("user_id", "organization_id", cohort.alias("cohort"))


def previous_run_dates(scores: DataFrame) -> DataFrame:
    """Each scored run date with the latest earlier scored date (null for the first).

    Run dates are few (one per scoring run), so the window over the distinct dates
    is small.
    """
    dates = scores.select("run_date").distinct()
    return dates.withColumn("prev_run_date", F.lag("run_date").over(Window.orderBy("run_date")))


def new_account_tasks(scores: DataFrame, reasons: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One call task per organization that became a PQA on a run date, keyed by organization and date."""
    dates = F.broadcast(previous_run_dates(scores))
    pqas = scores.where(F.col("is_pqa")).join(dates, "run_date")
    before = scores.where(F.col("is_pqa")).select(F.col("organization_id").alias("_p_org"),
                                                  F.col("run_date").alias("_p_date"))
    new = pqas.join(before, (F.col("organization_id") == F.col("_p_org")) & (F.col("prev_run_date") == F.col("_p_date")),
                    "left_anti")
    texts = ordered_reasons(reasons).select(F.col("organization_id").alias("_t_org"),
                                            F.col("run_date").alias("_t_date"), "reasons")
    j = new.join(texts, (F.col("organization_id") == F.col("_t_org")) & (F.col("run_date") == F.col("_t_date")), "left")
    return j.select(
        F.concat(F.col("organization_id"), F.lit("|"), F.date_format("run_date", "yyyy-MM-dd")).alias("task_key"),
        "organization_id", "run_date", "contact_user_id",
        F.concat(F.lit("PQA: call "), F.coalesce(F.col("contact_user_id"), F.lit("unknown contact"))).alias("subject"),
        F.date_add("run_date", config.task_due_days).alias("due_date"),
        F.coalesce(F.col("reasons"), F.array().cast("array<string>")).alias("reasons"),
    )
