"""Behaviour summaries, windowed scoring of users and organizations, signal reasons and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.functions.frames import in_window, materialize, window_bounds
from signalyard.functions.numeric import round_half_away, round_quotient
from signalyard.operators.ranking import percent_ranks_exact, row_number_exact


def _name_counts(config: ScoringConfig) -> list:
    return [F.count_if(F.col("event_name") == n).cast("long").alias(f"{n}_count") for n in config.event_names]


def _zero_fill(config: ScoringConfig) -> list:
    return [F.coalesce(F.col(f"{n}_count"), F.lit(0).cast("long")).alias(f"{n}_count") for n in config.event_names]


def user_behavior(users: DataFrame, clean: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """All-time clean behaviour per user, zero-filled; events of unknown users are ignored.

    Events are aggregated per user before the join, so the join is one row per user.
    """
    agg = clean.groupBy(F.col("user_id").alias("_b_user")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("event_name").alias("distinct_event_types"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        *_name_counts(config),
    )
    joined = users.select("user_id", "organization_id").join(agg, F.col("user_id") == F.col("_b_user"), "left")
    return joined.select(
        "user_id", "organization_id",
        F.coalesce("total_events", F.lit(0)).cast("long").alias("total_events"),
        F.coalesce("distinct_event_types", F.lit(0)).cast("long").alias("distinct_event_types"),
        "first_event_at", "last_event_at", *_zero_fill(config),
    )


def org_behavior(orgs: DataFrame, users: DataFrame, clean: DataFrame,
                 config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """All-time clean behaviour per organization (by the event's filled organization), with headcount."""
    heads = users.where(F.col("organization_id").isNotNull()).groupBy(
        F.col("organization_id").alias("_h_org")).agg(F.count(F.lit(1)).alias("total_users"))
    agg = clean.where(F.col("organization_id").isNotNull()).groupBy(F.col("organization_id").alias("_e_org")).agg(
        F.countDistinct("user_id").alias("users_with_events"),
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("event_name").alias("distinct_event_types"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        *_name_counts(config),
    )
    base = orgs.select("organization_id")
    joined = (base.join(heads, F.col("organization_id") == F.col("_h_org"), "left")
              .join(agg, F.col("organization_id") == F.col("_e_org"), "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "organization_id",
        F.coalesce("total_users", zero).cast("long").alias("total_users"),
        F.coalesce("users_with_events", zero).cast("long").alias("users_with_events"),
        F.coalesce("total_events", zero).cast("long").alias("total_events"),
        F.coalesce("distinct_event_types", zero).cast("long").alias("distinct_event_types"),
        "first_event_at", "last_event_at", *_zero_fill(config),
    )


def event_rules(weights: DataFrame) -> DataFrame:
    """Rulebook rows for product events, keyed by event name."""
    return weights.where(F.col("source") == "event").select(
        F.col("behavior").alias("_r_name"), "family", F.col("weight").cast("int").alias("weight"),
        "in_org_score", "in_user_score")


def scored_events(clean: DataFrame, rules_by_event: DataFrame, run_dates: DataFrame,
                  config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean events inside each run date's window, with the rule's family, weight and flags.

    ``run_dates`` is the small (broadcast) table of run dates and window bounds; the
    range condition runs as a broadcast nested-loop join after a literal time filter
    that reaches the Parquet scan. ``rules_by_event`` comes from :func:`event_rules`.
    """
    lo, hi = window_bounds(config.run_dates, config.window_days)
    events = clean.where((F.col("event_timestamp") >= F.lit(lo)) & (F.col("event_timestamp") < F.lit(hi)))
    in_dates = events.join(run_dates, in_window(F.col("event_timestamp")), "inner")
    ruled = in_dates.join(rules_by_event, F.col("event_name") == F.col("_r_name"), "inner")
    return ruled.select("event_id", "run_date", "user_id", "organization_id", "event_name", "event_timestamp",
                        "family", "weight", "in_org_score", "in_user_score")


def user_scores(users: DataFrame, scored: DataFrame, run_dates: DataFrame,
                config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Usage and buying points of every user per run date, ranked within the organization.

    The rank is exact and distributed, so a very large organization is not ranked in
    one task. The contact is rank 1 with a score above 0.
    """
    pts = scored.where(F.col("in_user_score")).groupBy(F.col("user_id").alias("_p_user"), F.col("run_date").alias("_p_date")).agg(
        F.sum(F.when(F.col("family") == "usage", F.col("weight")).otherwise(0)).alias("_usage"),
        F.sum(F.when(F.col("family") == "buying", F.col("weight")).otherwise(0)).alias("_buying"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    grid = users.select("user_id", "organization_id").crossJoin(run_dates.select("run_date"))
    scored_users = grid.join(
        pts, (F.col("user_id") == F.col("_p_user")) & (F.col("run_date") == F.col("_p_date")), "left").select(
        "user_id", "run_date", "organization_id",
        F.coalesce("_usage", F.lit(0)).cast("long").alias("user_usage_score"),
        F.coalesce("_buying", F.lit(0)).cast("long").alias("user_buying_score"),
        (F.coalesce("_usage", F.lit(0)) + F.coalesce("_buying", F.lit(0))).cast("long").alias("user_intent_score"),
        "last_event_at",
    )
    ranked = row_number_exact(
        scored_users, ["organization_id", "run_date"],
        [("user_intent_score", False, True), ("last_event_at", False, True), ("user_id", True, False)],
        "rank_in_org")
    return ranked.select(
        "user_id", "run_date", "organization_id", "user_usage_score", "user_buying_score", "user_intent_score",
        "last_event_at", "rank_in_org",
        ((F.col("rank_in_org") == 1) & (F.col("user_intent_score") > 0)).alias("is_contact"),
        F.lit(config.score_version).alias("score_version"),
    )


def eligible_orgs(orgs: DataFrame) -> DataFrame:
    """Active organizations whose plan is not enterprise (any case); null flag or plan is ineligible."""
    return orgs.where(F.coalesce(F.col("is_active") & (F.lower(F.col("plan_type")) != "enterprise"), F.lit(False)))


def window_pipelines(pipelines: DataFrame, run_dates: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged pipelines created in each run date's window, counted per organization and date."""
    lo, hi = window_bounds(config.run_dates, config.window_days)
    recent = pipelines.where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi))
                             & F.col("organization_id").isNotNull())
    return recent.join(run_dates, in_window(F.col("created_at")), "inner").groupBy(
        "organization_id", "run_date").agg(
        F.count(F.lit(1)).alias("pipelines_run"), F.max("created_at").alias("last_pipeline_at"))


def org_contacts(users: DataFrame, scored: DataFrame) -> DataFrame:
    """Each organization's contact per run date: its rank-1 user when that user scores above 0.

    The same order as the user ranking (score desc, last event desc nulls last, user
    id) taken as a ``min`` over a struct, so the pick is a map-side partial aggregate
    and a very large organization never sits whole in one task. Only users with
    points can be contacts, so only scored events are read.
    """
    pts = scored.where(F.col("in_user_score") & F.col("user_id").isNotNull()).groupBy("user_id", "run_date").agg(
        F.sum(F.when(F.col("family").isin("usage", "buying"), F.col("weight")).otherwise(0)).alias("_score"),
        F.max("event_timestamp").alias("_last"))
    return pick_contacts(users, pts, ["run_date"])


def pick_contacts(users: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """The contact of each organization and ``keys``, from each user's ``_score`` and ``_last`` event time: contact_user_id."""
    owners = users.where(F.col("organization_id").isNotNull()).select(
        F.col("user_id").alias("_u_id"), F.col("organization_id"))
    j = points.where(F.col("_score") > 0).join(owners, F.col("user_id") == F.col("_u_id"), "inner")
    best = F.min(F.struct((-F.col("_score")).alias("s"), F.col("_last").isNull().alias("n"),
                          (-F.unix_micros("_last")).alias("t"), F.col("user_id").alias("u")))
    return j.groupBy("organization_id", *keys).agg(best.alias("_b")).select(
        "organization_id", *keys, F.col("_b.u").alias("contact_user_id"))


def org_scores(orgs: DataFrame, users: DataFrame, pipeline_counts: DataFrame, scored: DataFrame,
               contacts: DataFrame, weights: DataFrame, run_dates: DataFrame,
               config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Usage and buying scores of eligible organizations per run date, percent-ranked and boxed.

    usage = pipelines x (weight of the pipeline rule) + event usage points / users;
    buying = buying points. Both are percent-ranked per run date across eligible
    organizations; a rank of at least 2/3 is high. Without the pipeline rule there
    are no rows.
    """
    heads = users.where(F.col("organization_id").isNotNull()).groupBy(
        F.col("organization_id").alias("_h_org")).agg(F.count(F.lit(1)).alias("_n_users"))
    points = scored.where(F.col("in_org_score") & F.col("organization_id").isNotNull()).groupBy(
        F.col("organization_id").alias("_e_org"), F.col("run_date").alias("_e_date")).agg(
        F.sum(F.when(F.col("family") == "usage", F.col("weight")).otherwise(0)).alias("_ev_usage"),
        F.sum(F.when(F.col("family") == "buying", F.col("weight")).otherwise(0)).alias("_ev_buying"),
    )
    pipes = pipeline_counts.select(F.col("organization_id").alias("_c_org"), F.col("run_date").alias("_c_date"),
                                   F.col("pipelines_run").alias("_pipes"))
    rule = weights.where((F.col("behavior") == config.pipeline_rule) & (F.col("source") == "ci")).select(
        F.col("weight").cast("long").alias("_pipe_weight")).limit(1)
    who = contacts.select(F.col("organization_id").alias("_k_org"), F.col("run_date").alias("_k_date"),
                          "contact_user_id")
    grid = eligible_orgs(orgs).select("organization_id", "plan_type").crossJoin(run_dates.select("run_date"))
    grid = grid.crossJoin(F.broadcast(rule))
    j = (grid.join(heads, F.col("organization_id") == F.col("_h_org"), "left")
         .join(pipes, (F.col("organization_id") == F.col("_c_org")) & (F.col("run_date") == F.col("_c_date")), "left")
         .join(points, (F.col("organization_id") == F.col("_e_org")) & (F.col("run_date") == F.col("_e_date")), "left")
         .join(who, (F.col("organization_id") == F.col("_k_org")) & (F.col("run_date") == F.col("_k_date")), "left"))
    n_users = F.coalesce("_n_users", F.lit(0)).cast("long")
    pipes_run = F.coalesce("_pipes", F.lit(0)).cast("long")
    ev_usage = F.coalesce("_ev_usage", F.lit(0)).cast("long")
    buying = F.coalesce("_ev_buying", F.lit(0)).cast("long")
    base = j.select(
        "organization_id", "run_date", "plan_type",
        n_users.alias("n_users"), pipes_run.alias("pipelines_run"), ev_usage.alias("event_usage_points"),
        usage_score(pipes_run * F.col("_pipe_weight"), ev_usage, n_users).alias("usage_score"),
        buying.cast("double").alias("buying_score"),
        "contact_user_id",
    ).withColumn("intent_score", F.col("usage_score") + F.col("buying_score"))
    return place_in_boxes(materialize(base), ["run_date"], config).select(
        "organization_id", "run_date", "plan_type", "n_users", "pipelines_run", "event_usage_points",
        "usage_score", "buying_score", "intent_score", "usage_pct_rank", "buying_pct_rank",
        "quadrant", "is_pqa", "contact_user_id")


def usage_score(pipeline_points: Column, event_points: Column, n_users: Column) -> Column:
    """Pipeline points plus event points per user; no event points without users."""
    per_user = F.when(n_users > 0, event_points.cast("double") / n_users.cast("double")).otherwise(F.lit(0.0))
    return pipeline_points.cast("double") + per_user


def place_in_boxes(scores: DataFrame, keys: list[str], config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Percent-rank ``usage_score`` and ``buying_score`` among the organizations of equal ``keys``; add quadrant and is_pqa."""
    ranked = percent_ranks_exact(scores, keys, {"usage_pct_rank": "usage_score", "buying_pct_rank": "buying_score"})
    high_u = F.col("usage_pct_rank") >= F.lit(config.high_threshold)
    high_b = F.col("buying_pct_rank") >= F.lit(config.high_threshold)
    quadrant = (F.when(high_u & high_b, "pqa").when(high_u, "heavy_user").when(high_b, "tyre_kicker")
                .otherwise("not_now"))
    return ranked.withColumns({"quadrant": quadrant, "is_pqa": high_u & high_b})


def scoring_signals(weights: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signals that explain an organization score: weighted event rules and the pipeline rule."""
    event_sig = (F.col("source") == "event") & F.col("in_org_score") & (F.col("weight") > 0)
    ci_sig = (F.col("source") == "ci") & (F.col("behavior") == config.pipeline_rule)
    return weights.where(event_sig | ci_sig).select(
        F.col("behavior").alias("signal"), F.col("source").alias("_sig_source"), "family",
        F.col("weight").cast("int").alias("weight"))


def signal_points(scores: DataFrame, scored: DataFrame, pipeline_counts: DataFrame, signals: DataFrame,
                  config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dense organization x run date x signal grid with counts, points and last seen time.

    Usage-event points are count x weight / users (multiplied first, 0 without users);
    buying and pipeline points are count x weight.
    """
    counts = scored.where(F.col("in_org_score") & F.col("organization_id").isNotNull()).groupBy(
        F.col("organization_id").alias("_e_org"), F.col("run_date").alias("_e_date"),
        F.col("event_name").alias("_e_name")).agg(
        F.count(F.lit(1)).alias("_ev_count"), F.max("event_timestamp").alias("_ev_last"))
    pipes = pipeline_counts.select(F.col("organization_id").alias("_c_org"), F.col("run_date").alias("_c_date"),
                                   F.col("last_pipeline_at").alias("_pipe_last"))
    grid = scores.select("organization_id", "run_date", "n_users", "is_pqa", "pipelines_run").crossJoin(signals)
    j = (grid.join(counts, (F.col("organization_id") == F.col("_e_org")) & (F.col("run_date") == F.col("_e_date"))
                   & (F.col("signal") == F.col("_e_name")) & (F.col("_sig_source") == "event"), "left")
         .join(pipes, (F.col("organization_id") == F.col("_c_org")) & (F.col("run_date") == F.col("_c_date"))
               & (F.col("_sig_source") == "ci"), "left"))
    is_ci = F.col("_sig_source") == "ci"
    count = F.when(is_ci, F.col("pipelines_run")).otherwise(F.coalesce("_ev_count", F.lit(0))).cast("long")
    raw_points = (count * F.col("weight")).cast("double")
    usage_event = (~is_ci) & (F.col("family") == "usage")
    points = F.when(usage_event, F.when(F.col("n_users") > 0, raw_points / F.col("n_users").cast("double"))
                    .otherwise(F.lit(0.0))).otherwise(raw_points)
    last_seen = F.when(is_ci, F.col("_pipe_last")).otherwise(F.col("_ev_last"))
    return j.select(
        "organization_id", "run_date", "signal", "family", "weight", "n_users", "is_pqa",
        count.alias("event_count"), points.alias("points"), last_seen.alias("last_seen_at"),
        F.when(is_ci, F.lit(True)).otherwise(F.lit(False)).alias("_is_ci"),
    )


def signal_reasons(points: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Percent-rank each signal across organizations and pick up to three stand-out reasons.

    The stand-out order of one organization spans only its signals (bounded by the
    rulebook), so it is an ordinary window; the cross-organization rank is exact and
    distributed.
    """
    ranked = percent_ranks_exact(materialize(points), ["run_date", "signal"], {"pct_rank": "points"})
    standout = Window.partitionBy("organization_id", "run_date").orderBy(
        F.col("pct_rank").desc(), F.col("points").desc(), F.col("signal").asc())
    ranked = ranked.withColumn("standout_rank", F.row_number().over(standout))
    is_reason = ((F.col("points") > 0) & (F.col("pct_rank") >= F.lit(config.high_threshold))
                 & (F.col("standout_rank") <= config.max_reasons))
    per_user = round_quotient(F.col("event_count"), F.col("n_users"), 1)
    show_per_user = (F.col("family") == "usage") & (~F.col("_is_ci")) & (F.col("n_users") > 0)
    pct = round_half_away(F.col("pct_rank") * F.lit(100.0), 0).cast("long")
    text = F.concat(
        F.col("signal"), F.lit(": "), F.col("event_count").cast("string"), F.lit(" in 90 days"),
        F.when(show_per_user, F.concat(F.lit(" ("), F.format_string("%.1f", per_user), F.lit(" per user)")))
        .otherwise(F.lit("")),
        F.lit(", above "), pct.cast("string"), F.lit("% of eligible orgs"),
    )
    return ranked.select(
        "organization_id", "run_date", "signal", "family", "weight", "n_users", "event_count", "points",
        "pct_rank", F.col("standout_rank").cast("int").alias("standout_rank"), is_reason.alias("is_reason"),
        F.when(is_reason, F.col("standout_rank")).cast("int").alias("reason_rank"),
        F.when(is_reason, text).alias("reason_text"),
        "last_seen_at", "is_pqa",
    )


def latest_real_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per organization and run date: the latest real outcome (log time, then id) and how many were logged.

    An aggregate with a map-side partial step, so an organization with very many
    corrections never sits whole in one task.
    """
    real = outcomes.where(~F.col("is_test"))
    latest = F.max(F.struct("logged_at_utc", "outcome_id", "outcome"))
    return real.groupBy("organization_id", "run_date").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_times_logged")).select(
        "organization_id", "run_date",
        F.col("_latest.outcome").alias("outcome"),
        F.col("_latest.logged_at_utc").alias("outcome_logged_at_utc"),
        "n_times_logged")


def org_outcomes(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every scored organization and run date with its latest real call outcome and flags."""
    latest = latest_real_outcomes(outcomes).select(
        F.col("organization_id").alias("_o_org"), F.col("run_date").alias("_o_date"),
        F.col("outcome").alias("_outcome"), "outcome_logged_at_utc", F.col("n_times_logged").alias("_n"))
    j = scores.join(latest, (F.col("organization_id") == F.col("_o_org")) & (F.col("run_date") == F.col("_o_date")),
                    "left")
    called = F.col("_n").isNotNull()
    outcome = F.coalesce(F.col("_outcome"), F.lit("not_called"))
    return j.select(
        F.concat(F.col("organization_id"), F.lit("|"), F.date_format("run_date", "yyyy-MM-dd")).alias("org_run_key"),
        "organization_id", "run_date", "plan_type", "n_users", "quadrant", "is_pqa", "intent_score",
        "contact_user_id", outcome.alias("outcome"), called.alias("was_called"),
        (called & (outcome != "no_reply")).alias("was_reached"),
        (outcome == "meeting_booked").alias("meeting_booked"),
        "outcome_logged_at_utc",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_times_logged"),
    )
