"""Diagnostics of the score and the data: rank correlations, cross-checks, funnels and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.functions.frames import materialize, run_dates_frame
from signalyard.functions.numeric import pearson, round_quotient, safe_ratio
from signalyard.operators.ranking import min_ranks_exact


def rank_correlations(df: DataFrame, group_by: list[str], key: list[str], pairs: dict[str, tuple[str, str]]
                      ) -> DataFrame:
    """Pearson correlation of SQL ranks (ties take the lowest rank) for each named column pair.

    All ranked columns are ranked in one exact distributed pass; the correlation is a
    plain aggregate, null with fewer than two rows or a constant rank column.
    """
    cols = sorted({c for pair in pairs.values() for c in pair})
    ranked = min_ranks_exact(materialize(df.select(*group_by, *key, *cols)), group_by,
                             {f"_r_{c}": c for c in cols})
    aggs = [pearson(F.col(f"_r_{x}"), F.col(f"_r_{y}")).alias(name) for name, (x, y) in pairs.items()]
    return ranked.groupBy(*group_by).agg(*aggs) if group_by else ranked.agg(*aggs)


def score_headcount_correlation(scores: DataFrame) -> DataFrame:
    """Per run date: do final scores follow headcount?"""
    return rank_correlations(scores, ["run_date"], ["organization_id"], {
        "users_vs_usage_score": ("n_users", "usage_score"),
        "pipelines_vs_usage_score": ("pipelines_run", "usage_score"),
        "users_vs_buying_score": ("n_users", "buying_score"),
    })


def usage_headcount_correlation(scores: DataFrame) -> DataFrame:
    """Per run date, before dividing by users: event share of usage and how each part tracks headcount."""
    parts = scores.select("run_date", "organization_id", "n_users",
                          F.col("event_usage_points").alias("event_points"),
                          F.col("pipelines_run").alias("pipeline_points"),
                          (F.col("event_usage_points") + F.col("pipelines_run")).alias("undivided_usage"))
    corr = rank_correlations(parts, ["run_date"], ["organization_id"], {
        "users_vs_event_points": ("n_users", "event_points"),
        "users_vs_pipelines": ("n_users", "pipeline_points"),
        "users_vs_usage_score": ("n_users", "undivided_usage"),
    })
    share = parts.groupBy(F.col("run_date").alias("_d")).agg(
        F.count(F.lit(1)).cast("long").alias("orgs"),
        safe_ratio(F.sum("event_points"), F.sum("undivided_usage")).alias("share_of_usage_from_events"))
    j = share.join(corr, F.col("_d") == F.col("run_date"), "left")
    return j.select(F.col("_d").alias("run_date"), "orgs", "share_of_usage_from_events", "users_vs_event_points",
                    "users_vs_pipelines", "users_vs_usage_score")


def event_ci_correlation(org_behavior: DataFrame, pipelines: DataFrame, workflows: DataFrame) -> DataFrame:
    """Across organizations: do event counts track headcount and the matching CI records?"""
    pipes = pipelines.groupBy(F.col("organization_id").alias("_p_org")).agg(
        F.count_if(F.col("status") == "success").alias("_ci_ok"), F.count_if(F.col("status") == "failed").alias("_ci_bad"))
    flows = workflows.groupBy(F.col("organization_id").alias("_w_org")).agg(F.count(F.lit(1)).alias("_ci_wf"))
    j = (org_behavior.join(pipes, F.col("organization_id") == F.col("_p_org"), "left")
         .join(flows, F.col("organization_id") == F.col("_w_org"), "left"))
    base = j.select("organization_id", "total_events", "total_users", "successful_pipeline_count",
                    "failed_pipeline_count", "run_workflow_count",
                    F.coalesce("_ci_ok", F.lit(0)).alias("ci_success"), F.coalesce("_ci_bad", F.lit(0)).alias("ci_failed"),
                    F.coalesce("_ci_wf", F.lit(0)).alias("ci_workflows"))
    return rank_correlations(base, [], ["organization_id"], {
        "events_vs_users": ("total_events", "total_users"),
        "successful_vs_ci": ("successful_pipeline_count", "ci_success"),
        "failed_vs_ci": ("failed_pipeline_count", "ci_failed"),
        "workflows_vs_ci": ("run_workflow_count", "ci_workflows"),
    })


def reason_ranking_comparison(reasons: DataFrame, top: int = 3) -> DataFrame:
    """Each PQA's top signals by raw points beside its top signals by stand-out rank.

    Both orders span one organization's signals (bounded by the rulebook).
    """
    pqa = reasons.where(F.col("is_pqa"))
    by_points = pqa.withColumn("position", F.row_number().over(
        Window.partitionBy("organization_id", "run_date").orderBy(F.col("points").desc(), F.col("signal").asc())))
    left = by_points.where(F.col("position") <= top).select("organization_id", "run_date", "position",
                                                             F.col("signal").alias("signal_by_points"))
    right = pqa.where(F.col("standout_rank") <= top).select(
        F.col("organization_id").alias("_o"), F.col("run_date").alias("_d"),
        F.col("standout_rank").alias("_p"), F.col("signal").alias("signal_by_standout"))
    j = left.join(right, (F.col("organization_id") == F.col("_o")) & (F.col("run_date") == F.col("_d"))
                  & (F.col("position") == F.col("_p")), "full")
    return j.select(
        F.coalesce("organization_id", "_o").alias("organization_id"), F.coalesce("run_date", "_d").alias("run_date"),
        F.coalesce("position", "_p").cast("int").alias("position"), "signal_by_points", "signal_by_standout",
        F.coalesce(F.col("signal_by_points") == F.col("signal_by_standout"), F.lit(False)).alias("same"))


def plan_crosscheck(orgs: DataFrame, users: DataFrame, clean: DataFrame, weights: DataFrame,
                    run_date: dt.date = dt.date(2026, 8, 31), config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per event behaviour: share of paid and free active organizations doing it and events per 100 users."""
    spark = orgs.sparkSession
    window = run_dates_frame(spark, [run_date], config.window_days)
    active = orgs.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("organization_id").alias("_a_org"),
        F.when(F.coalesce(F.lower("plan_type") == "free", F.lit(False)), "free").otherwise("paid").alias("grp"))
    org_n = active.groupBy("grp").agg(F.count(F.lit(1)).alias("_orgs"))
    user_n = users.join(active, F.col("organization_id") == F.col("_a_org")).groupBy("grp").agg(
        F.count(F.lit(1)).alias("_users"))
    ev = (clean.join(window, (F.col("event_timestamp") >= F.col("window_start"))
                     & (F.col("event_timestamp") < F.col("window_end")))
          .join(active, F.col("organization_id") == F.col("_a_org")))
    per = ev.groupBy("event_name", "grp").agg(F.countDistinct("organization_id").alias("_doing"),
                                              F.count(F.lit(1)).alias("_events"))
    rules = weights.where(F.col("source") == "event").select("behavior", "family", F.col("weight").cast("int"))
    grid = rules.crossJoin(F.broadcast(org_n.join(user_n, "grp", "full")))
    j = grid.join(per, (F.col("behavior") == F.col("event_name")) & (grid["grp"] == per["grp"]), "left").select(
        "behavior", "family", "weight", grid["grp"].alias("grp"), "_orgs", "_users",
        F.coalesce("_doing", F.lit(0)).alias("_doing"), F.coalesce("_events", F.lit(0)).alias("_events"))
    pct = round_quotient(F.col("_doing") * 100, F.col("_orgs"), 1)
    per100 = round_quotient(F.col("_events") * 100, F.col("_users"), 1)
    wide = j.groupBy("behavior", "family", "weight").agg(
        F.max(F.when(F.col("grp") == "paid", pct)).alias("pct_paid_orgs"),
        F.max(F.when(F.col("grp") == "free", pct)).alias("pct_free_orgs"),
        F.max(F.when(F.col("grp") == "paid", per100)).alias("per_100_users_paid"),
        F.max(F.when(F.col("grp") == "free", per100)).alias("per_100_users_free"))
    return rules.select(F.col("behavior").alias("_b")).join(wide, F.col("_b") == F.col("behavior"), "left").select(
        F.col("_b").alias("behavior"), "family", "weight", "pct_paid_orgs", "pct_free_orgs", "per_100_users_paid",
        "per_100_users_free")


def cleaning_funnel(raw: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows each cleaning rule touches, in order, and the rows left after it."""
    r = raw.agg(F.count(F.lit(1)).alias("stored"), F.countDistinct("event_id").alias("distinct_ids"))
    valid = F.coalesce(F.col("is_valid_event_name"), F.lit(False))
    period = F.coalesce(F.col("is_within_data_period"), F.lit(False))
    repeat = F.coalesce(F.col("is_repeat_of_one_time_event"), F.lit(False))
    f = flagged.agg(
        F.count_if(F.col("organization_was_filled")).alias("filled"),
        F.count_if(~valid).alias("bad_name"),
        F.count_if(valid & ~period).alias("late"),
        F.count_if(valid & period & repeat).alias("repeats"))
    j = r.crossJoin(f)
    left1 = F.col("distinct_ids")
    def step(i: int, rule: str, affected, left) -> object:
        return F.struct(F.lit(i).alias("step"), F.lit(rule).alias("rule"),
                        affected.cast("long").alias("rows_affected"), left.cast("long").alias("rows_left"))

    after_names = left1 - F.col("bad_name")
    after_cutoff = after_names - F.col("late")
    rows = F.array(
        step(0, "raw", F.lit(0), F.col("stored")),
        step(1, "duplicates", F.col("stored") - left1, left1),
        step(2, "organization_filled", F.col("filled"), left1),
        step(3, "unknown_name", F.col("bad_name"), after_names),
        step(4, "past_cutoff", F.col("late"), after_cutoff),
        step(5, "repeat_one_time", F.col("repeats"), after_cutoff - F.col("repeats")),
    )
    return j.select(F.inline(rows)).select(F.col("step").cast("int"), "rule", "rows_affected", "rows_left")


def behavior_coverage(clean: DataFrame, users: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per valid behaviour: clean events, distinct users and their share of all users, zero-filled."""
    spark = clean.sparkSession
    names = spark.createDataFrame([(n,) for n in config.event_names], "event_name string")
    per = clean.groupBy(F.col("event_name").alias("_n")).agg(
        F.count(F.lit(1)).alias("_events"), F.countDistinct("user_id").alias("_users"))
    total = users.agg(F.count(F.lit(1)).alias("_all"))
    j = names.join(per, F.col("event_name") == F.col("_n"), "left").crossJoin(total)
    zero = F.lit(0).cast("long")
    return j.select("event_name", F.coalesce("_events", zero).cast("long").alias("events"),
                    F.coalesce("_users", zero).cast("long").alias("users"),
                    safe_ratio(F.coalesce("_users", zero), F.col("_all")).alias("share_of_users"))


def consistency_profile(projects: DataFrame, pipelines: DataFrame, workflows: DataFrame, jobs: DataFrame,
                        staged_events: DataFrame) -> DataFrame:
    """Counts of contradictions across CI records and events; nulls and missing parents are not counted."""
    p = pipelines.select(F.col("pipeline_id").alias("_p_id"), F.col("created_at").alias("_p_created"),
                         F.col("project_id").alias("_p_project"), F.col("organization_id").alias("_p_org"))
    w = workflows.select(F.col("workflow_id").alias("_w_id"), F.col("created_at").alias("_w_created"))
    pr = projects.select(F.col("project_id").alias("_pr_id"), F.col("organization_id").alias("_pr_org"))
    wf_before = workflows.join(p, F.col("pipeline_id") == F.col("_p_id")).agg(
        F.count_if(F.col("created_at") < F.col("_p_created")).alias("v"))
    job_before = jobs.join(w, F.col("workflow_id") == F.col("_w_id")).agg(
        F.count_if(F.col("started_at") < F.col("_w_created")).alias("v"))
    pipe_org = p.join(pr, F.col("_p_project") == F.col("_pr_id")).agg(
        F.count_if(F.col("_p_org") != F.col("_pr_org")).alias("v"))
    wf_proj = workflows.join(p, F.col("pipeline_id") == F.col("_p_id")).agg(
        F.count_if(F.col("project_id") != F.col("_p_project")).alias("v"))
    running = jobs.agg(F.count_if((F.col("status") == "running") & F.col("stopped_at").isNotNull()).alias("v"))
    plans = staged_events.where(F.col("plan_type").isNotNull() & F.col("organization_id").isNotNull()).groupBy(
        "organization_id").agg(F.countDistinct("plan_type").alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("v"))
    parts = [("workflow_before_pipeline", wf_before), ("job_before_workflow", job_before),
             ("pipeline_org_not_project_org", pipe_org), ("workflow_project_not_pipeline_project", wf_proj),
             ("running_job_with_stop", running), ("org_with_several_event_plans", plans)]
    out = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("violations"))
        out = one if out is None else out.unionByName(one)
    return out
