"""Data-quality checks. Each returns the offending rows (or counts); an empty result passes.

The generic checks take a list of targets; each target names a table of the build
and a column, so one job checks every declared rule with one aggregate per table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard import config as cfg
from signalyard.functions.numeric import TWO_THIRDS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null(tables: Mapping[str, DataFrame], targets: Sequence[str]) -> DataFrame:
    """Null count per ``table.column`` target; every target gets a row. One aggregate per table."""
    by_table: dict[str, list[str]] = {}
    for t in targets:
        table, col = t.split(".", 1)
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
        stack = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("target"), F.col(f"_{i}").cast("long").alias("null_rows"))
                          for i, c in enumerate(cols)])
        parts.append(agg.select(F.inline(stack)))
    return _union(parts)


def duplicate_keys(tables: Mapping[str, DataFrame], targets: Sequence[str]) -> DataFrame:
    """Non-null key values occurring more than once, per target."""
    parts = []
    for t in targets:
        table, col = t.split(".", 1)
        parts.append(tables[table].where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).cast("long").alias("occurrences")).where(F.col("occurrences") > 1)
                     .select(F.lit(t).alias("target"), "value", "occurrences"))
    return _union(parts)


def key_combinations(tables: Mapping[str, DataFrame], targets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Key tuples occurring more than once (nulls equal to nulls), keyed by their '|'-joined text."""
    parts = []
    for table, cols in targets.items():
        text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(tables[table].groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("target"), text.alias("key_text"), "occurrences"))
    return _union(parts)


def accepted_values(tables: Mapping[str, DataFrame], targets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Non-null values outside each target's accepted set, with their row counts."""
    parts = []
    for t, values in targets.items():
        table, col = t.split(".", 1)
        parts.append(tables[table].where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
                     .groupBy(F.col(col).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(t).alias("target"), "value", "rows"))
    return _union(parts)


def relationships(tables: Mapping[str, DataFrame],
                  targets: Sequence[tuple[str, str, str, Callable[[DataFrame], DataFrame] | None]]) -> DataFrame:
    """Non-null child keys with no equal parent key (``left_anti``), with the child rows carrying each.

    A target is (label, "child_table.column", "parent_table.column", optional child filter).
    """
    parts = []
    for label, child, parent, where in targets:
        ct, cc = child.split(".", 1)
        pt, pc = parent.split(".", 1)
        kids = tables[ct] if where is None else where(tables[ct])
        keys = tables[pt].select(F.col(pc).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
        orphans = kids.where(F.col(cc).isNotNull()).join(keys, F.col(cc) == F.col("_parent"), "left_anti")
        parts.append(orphans.groupBy(F.col(cc).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(label).alias("target"), "value", "rows"))
    return _union(parts)


def accepted_range(tables: Mapping[str, DataFrame], targets: Sequence[tuple[str, Callable[[Column], Column]]]
                   ) -> DataFrame:
    """Non-null values breaking each target's bound; every target gets a row."""
    parts = []
    for t, ok in targets:
        table, col = t.split(".", 1)
        c = F.col(col)
        parts.append(tables[table].agg(F.count_if(c.isNotNull() & ~ok(c)).cast("long").alias("out_of_range"))
                     .select(F.lit(t).alias("target"), "out_of_range"))
    return _union(parts)


def behavior_totals_match(user_b: DataFrame, org_b: DataFrame, clean: DataFrame) -> DataFrame:
    """Behaviour tables whose event totals differ from the clean event count."""
    expected = clean.agg(F.count(F.lit(1)).cast("long").alias("expected"))
    u = user_b.agg(F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("total")).select(
        F.lit("user_behavior").alias("source"), "total")
    o = org_b.agg(F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("total")).select(
        F.lit("org_behavior").alias("source"), "total")
    return u.unionByName(o).crossJoin(expected).where(F.col("total") != F.col("expected"))


def events_without_weights(clean: DataFrame, weights: DataFrame) -> DataFrame:
    """Clean event names with no rule of any source, with their event counts."""
    rules = weights.select(F.col("behavior").alias("_b"))
    return (clean.groupBy("event_name").agg(F.count(F.lit(1)).cast("long").alias("events"))
            .join(rules, F.col("event_name") == F.col("_b"), "left_anti"))


def pqas_without_reasons(scores: DataFrame, reasons: DataFrame) -> DataFrame:
    """PQAs with no reason on their run date (a warning)."""
    have = reasons.where(F.col("is_reason")).select(F.col("organization_id").alias("_o"), F.col("run_date").alias("_d"))
    return scores.where(F.col("is_pqa")).join(
        have, (F.col("organization_id") == F.col("_o")) & (F.col("run_date") == F.col("_d")), "left_anti").select(
        "organization_id", "run_date", "intent_score")


def one_contact_per_pqa(scores: DataFrame, product_users: DataFrame) -> DataFrame:
    """Latest-run PQAs that do not have exactly one flagged contact in the product user table."""
    latest = scores.agg(F.max("run_date").alias("_latest"))
    pqas = scores.join(F.broadcast(latest), F.col("run_date") == F.col("_latest")).where(F.col("is_pqa")).select(
        "organization_id")
    contacts = product_users.where(F.col("is_pqa_contact")).groupBy(F.col("organization_id").alias("_o")).agg(
        F.count(F.lit(1)).alias("_n"))
    j = pqas.join(contacts, F.col("organization_id") == F.col("_o"), "left")
    return j.select("organization_id", F.coalesce("_n", F.lit(0)).cast("long").alias("contacts")).where(
        F.col("contacts") != 1)


def orphan_outcomes(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    """Real logged outcomes that match no scored organization on their run date (a warning)."""
    keys = scores.select(F.col("organization_id").alias("_o"), F.col("run_date").alias("_d"))
    return outcomes.where(~F.col("is_test")).join(
        keys, (F.col("organization_id") == F.col("_o")) & (F.col("run_date") == F.col("_d")), "left_anti").select(
        "outcome_id", "organization_id", "run_date", "outcome")


def pqa_share_above_half(scores: DataFrame) -> DataFrame:
    """Run dates where more than half of the eligible organizations are PQAs (a warning)."""
    per = scores.groupBy("run_date").agg(F.count(F.lit(1)).cast("long").alias("eligible_orgs"),
                                         F.count_if(F.col("is_pqa")).cast("long").alias("pqa_count"))
    return per.where(F.col("pqa_count") * 2 > F.col("eligible_orgs"))


def points_add_up(scores: DataFrame, reasons: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Scores whose signal points are missing or differ from the usage or buying score."""
    sums = reasons.groupBy(F.col("organization_id").alias("_o"), F.col("run_date").alias("_d")).agg(
        F.sum(F.when(F.col("family") == "usage", F.col("points")).otherwise(0.0)).alias("signal_usage_points"),
        F.sum(F.when(F.col("family") == "buying", F.col("points")).otherwise(0.0)).alias("signal_buying_points"))
    j = scores.join(sums, (F.col("organization_id") == F.col("_o")) & (F.col("run_date") == F.col("_d")), "left")
    bad = (F.col("_o").isNull() | (F.abs(F.col("signal_usage_points") - F.col("usage_score")) > tolerance)
           | (F.abs(F.col("signal_buying_points") - F.col("buying_score")) > tolerance))
    return j.where(bad).select("organization_id", "run_date", "usage_score", "signal_usage_points", "buying_score",
                               "signal_buying_points")


def reason_rule(reasons: DataFrame, max_reasons: int = 3) -> DataFrame:
    """Organizations with too many reasons or a reason ranked below the two-thirds bar."""
    per = reasons.groupBy("organization_id", "run_date").agg(
        F.count_if(F.col("is_reason")).cast("long").alias("reasons"),
        F.min(F.when(F.col("is_reason"), F.col("pct_rank"))).alias("min_reason_pct_rank"))
    return per.where((F.col("reasons") > max_reasons) | (F.col("min_reason_pct_rank") < F.lit(TWO_THIRDS)))


def crm_matches_scores(scores: DataFrame, crm: DataFrame) -> DataFrame:
    """PQAs the CRM sync would drop or send half-empty, and synced PQAs the scores do not support."""
    latest = scores.agg(F.max("run_date").alias("_latest"))
    expected = scores.join(F.broadcast(latest), F.col("run_date") == F.col("_latest")).where(F.col("is_pqa")).select(
        F.col("organization_id").alias("_e"))
    synced = crm.where(F.col("is_pqa")).select(F.col("organization_id").alias("_s"), "contact_user_id", "reason_1")
    j = expected.join(synced, F.col("_e") == F.col("_s"), "full")
    problem = (F.when(F.col("_s").isNull(), "missing from sync").when(F.col("_e").isNull(), "not a PQA in the scores")
               .when(F.col("contact_user_id").isNull(), "no contact").when(F.col("reason_1").isNull(), "no reason"))
    return j.select(F.coalesce("_e", "_s").alias("organization_id"), problem.alias("problem")).where(
        F.col("problem").isNotNull())


def reconcile(got: DataFrame, want: DataFrame, keys: Sequence[str], tolerance: float = 1e-6) -> DataFrame:
    """Differences between two metric tables: missing keys, null mismatches, values beyond tolerance.

    Keys match null-safely; a value passes when both are null or
    ``|got - want| <= tolerance x max(1, |want|)``. One row per key and measure that differs.
    """
    measures = [c for c in want.columns if c not in keys]
    g = got.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[F.col(m).alias(f"_gv_{m}") for m in measures],
                   F.lit(True).alias("_in_got"))
    w = want.select(*keys, *[F.col(m).alias(f"_wv_{m}") for m in measures], F.lit(True).alias("_in_want"))
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = part if cond is None else cond & part
    j = w.join(g, cond, "full")
    rows = []
    for m in measures:
        gv, wv = F.col(f"_gv_{m}"), F.col(f"_wv_{m}")
        kind = dict(want.dtypes)[m]
        numeric = kind in ("double", "float", "bigint", "int", "smallint", "tinyint") or kind.startswith("decimal")
        if numeric:
            close = F.abs(gv.cast("double") - wv.cast("double")) <= F.lit(tolerance) * F.greatest(
                F.lit(1.0), F.abs(wv.cast("double")))
            same = (gv.isNull() & wv.isNull()) | F.coalesce(close, F.lit(False))
        else:
            same = gv.cast("string").eqNullSafe(wv.cast("string"))
        issue = (F.when(F.col("_in_got").isNull(), "missing in served").when(F.col("_in_want").isNull(), "extra in served")
                 .when(~same, "value differs"))
        rows.append(F.struct(F.lit(m).alias("measure"), issue.alias("issue"), gv.cast("string").alias("got"),
                             wv.cast("string").alias("want")))
    key_text = F.concat_ws("|", *[F.coalesce(F.coalesce(F.col(k), F.col(f"_g_{k}")).cast("string"), F.lit(""))
                                  for k in keys])
    return j.select(key_text.alias("key_text"), F.inline(F.array(*rows))).where(F.col("issue").isNotNull())


def outcome_accounting(scores: DataFrame, org_outcomes: DataFrame, outcomes: DataFrame, orphans: DataFrame
                       ) -> DataFrame:
    """One row: outcome rows match score rows, and every real outcome is counted or an orphan."""
    a = scores.agg(F.count(F.lit(1)).cast("long").alias("score_rows"))
    b = org_outcomes.agg(F.count(F.lit(1)).cast("long").alias("outcome_rows"),
                         F.coalesce(F.sum("n_times_logged"), F.lit(0)).cast("long").alias("times_logged"))
    c = outcomes.agg(F.count_if(~F.col("is_test")).cast("long").alias("real_outcomes"))
    d = orphans.agg(F.count(F.lit(1)).cast("long").alias("orphans"))
    j = a.crossJoin(b).crossJoin(c).crossJoin(d)
    return j.select("*", ((F.col("outcome_rows") == F.col("score_rows"))
                          & (F.col("times_logged") == F.col("real_outcomes") - F.col("orphans"))).alias("balanced"))


# ---- declared targets of the staged tables

NOT_NULL_TARGETS = (
    "organizations.organization_id", "users.user_id", "users.organization_id", "projects.project_id",
    "projects.organization_id", "staged_ci_runs.pipeline_id", "staged_ci_runs.project_id",
    "staged_ci_runs.organization_id", "staged_workflows.workflow_id", "staged_workflows.pipeline_id",
    "staged_jobs.job_id", "staged_jobs.workflow_id", "staged_events.event_id", "staged_events.user_id",
    "staged_events.event_name", "flagged_events.organization_id", "staged_outcomes.outcome_id",
    "staged_outcomes.organization_id", "signal_weights.weight",
)

DUPLICATE_TARGETS = (
    "organizations.organization_id", "users.user_id", "projects.project_id", "pipelines.pipeline_id",
    "staged_ci_runs.pipeline_id", "staged_workflows.workflow_id", "staged_jobs.job_id", "product_events.event_id",
    "staged_events.event_id", "clean_events.event_id", "staged_outcomes.outcome_id", "signal_weights.behavior",
)

KEY_COMBINATION_TARGETS = {
    "org_intent_scores": ("organization_id", "run_date"),
    "user_intent_scores": ("user_id", "run_date"),
    "signal_reasons": ("organization_id", "run_date", "signal"),
    "org_outcomes": ("organization_id", "run_date"),
}

ACCEPTED_VALUE_TARGETS = {
    "organizations.plan_type": cfg.PLAN_TYPES,
    "organizations.country": cfg.COUNTRIES,
    "users.country": cfg.COUNTRIES,
    "users.device_type": cfg.DEVICE_TYPES,
    "users.source": cfg.USER_SOURCES,
    "projects.repo_provider": cfg.REPO_PROVIDERS,
    "projects.default_branch": cfg.DEFAULT_BRANCHES,
    "staged_ci_runs.status": cfg.PIPELINE_STATUSES,
    "staged_ci_runs.trigger_type": cfg.TRIGGER_TYPES,
    "staged_ci_runs.branch": cfg.PIPELINE_BRANCHES,
    "staged_workflows.workflow_name": cfg.WORKFLOW_NAMES,
    "staged_workflows.status": cfg.RUN_STATUSES,
    "staged_jobs.status": cfg.RUN_STATUSES,
    "staged_events.event_name": cfg.EVENT_NAMES,
    "staged_outcomes.outcome": cfg.OUTCOMES,
}

RELATIONSHIP_TARGETS = (
    ("users.organization_id -> organizations", "users.organization_id", "organizations.organization_id", None),
    ("staged_events.user_id -> users", "staged_events.user_id", "users.user_id", None),
    ("projects.organization_id -> organizations", "projects.organization_id", "organizations.organization_id", None),
    ("staged_ci_runs.project_id -> projects", "staged_ci_runs.project_id", "projects.project_id", None),
    ("staged_ci_runs.organization_id -> organizations", "staged_ci_runs.organization_id",
     "organizations.organization_id", None),
    ("staged_workflows.pipeline_id -> staged_ci_runs", "staged_workflows.pipeline_id", "staged_ci_runs.pipeline_id",
     None),
    ("staged_jobs.workflow_id -> staged_workflows", "staged_jobs.workflow_id", "staged_workflows.workflow_id", None),
    ("staged_outcomes.organization_id -> organizations", "staged_outcomes.organization_id",
     "organizations.organization_id", None),
    ("signal_weights.behavior -> clean_events", "signal_weights.behavior", "clean_events.event_name",
     lambda df: df.where(F.col("source") == "event")),
)

RANGE_TARGETS = (
    ("staged_workflows.duration_seconds", lambda c: c >= 0),
    ("staged_jobs.duration_seconds", lambda c: c >= 0),
    ("staged_jobs.duration_seconds_recorded", lambda c: c >= 0),
    ("signal_weights.weight", lambda c: c >= 0),
    ("staged_events.event_timestamp", lambda c: c < F.lit(cfg.DEFAULT_CONFIG.data_cutoff)),
)

# Checks and targets that only warn; every other failure is an error that blocks publishing.
WARN_CHECKS = ("pqas_without_reasons", "orphan_outcomes", "pqa_share_check")
WARN_TARGETS = (
    "staged_ci_runs.project_id -> projects", "staged_workflows.pipeline_id -> staged_ci_runs",
    "staged_ci_runs.status", "staged_events.event_name", "flagged_events.organization_id",
    "staged_events.event_timestamp", "pipelines.pipeline_id", "product_events.event_id",
)


def quality_report(results: Mapping[str, tuple[DataFrame, str | None, Sequence[str]]]) -> DataFrame:
    """Failure count and status per check and target.

    ``results`` maps check name to (result, count column or None, declared targets).
    For a targeted check, failures sum its count column per target (every declared
    target gets a row); otherwise failures count the result rows.
    """
    spark = next(iter(results.values()))[0].sparkSession
    parts = []
    for check, (df, count_col, targets) in results.items():
        if targets:
            declared = spark.createDataFrame([(t,) for t in targets], "target string")
            agg = df.groupBy(F.col("target").alias("_t")).agg(
                F.sum(F.col(count_col) if count_col else F.lit(1)).cast("long").alias("_f"))
            part = declared.join(agg, F.col("target") == F.col("_t"), "left").select(
                F.lit(check).alias("check_name"), "target", F.coalesce("_f", F.lit(0)).cast("long").alias("failures"))
        else:
            part = df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(check).alias("check_name"), F.lit(check).alias("target"), "failures")
        parts.append(part)
    rep = _union(parts)
    warn = F.col("check_name").isin(*WARN_CHECKS) | F.col("target").isin(*WARN_TARGETS)
    severity = F.when(warn, "warn").otherwise("error")
    return rep.select("check_name", "target", severity.alias("severity"), "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise(severity).alias("status"))
