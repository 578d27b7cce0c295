"""Call lists, explanations, history and the review of the list against logged outcomes.

Every report runs over all accounts and all run dates at once; asking about one
account is a filter on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, QUADRANT_OWNERS, QUADRANTS, ScoringConfig
from signalyard.functions.numeric import round_quotient
from signalyard.operators.activation import ordered_reasons, previous_run_dates
from signalyard.operators.ranking import rows_below


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def scored_run_dates(scores: DataFrame, keep: int = 10) -> DataFrame:
    """Each organization's most recent scored run dates, newest first (recency 1 is newest).

    Partitioned by organization, one row per run date of that organization: a
    bounded window.
    """
    w = Window.partitionBy("organization_id").orderBy(F.col("run_date").desc())
    return (scores.select("organization_id", "run_date").distinct()
            .withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= keep))


def call_list(scores: DataFrame, reasons: DataFrame) -> DataFrame:
    """PQAs per run date by intent score, with list position, size and ordered reasons.

    The position is an exact distributed rank, so a long list is not ordered in a
    single task.
    """
    pqas = scores.where(F.col("is_pqa"))
    ranked = rows_below(pqas, ["run_date"], [("intent_score", False, True), ("organization_id", True)],
                        "_below", "list_size")
    texts = ordered_reasons(reasons).select(F.col("organization_id").alias("_t_org"),
                                            F.col("run_date").alias("_t_date"), "reasons", "reason_signals")
    j = ranked.join(texts, (F.col("organization_id") == F.col("_t_org")) & (F.col("run_date") == F.col("_t_date")),
                    "left")
    empty = F.array().cast("array<string>")
    return j.select(
        "run_date", (F.col("_below") + 1).cast("int").alias("position"), "organization_id",
        F.col("list_size").cast("long").alias("list_size"), "plan_type", "n_users", "intent_score",
        "contact_user_id", "usage_pct_rank", "buying_pct_rank",
        F.coalesce("reasons", empty).alias("reasons"), F.coalesce("reason_signals", empty).alias("reason_signals"),
    )


def account_explanations(orgs: DataFrame, scores: DataFrame, user_scores: DataFrame,
                         reasons: DataFrame) -> DataFrame:
    """Every organization's latest score with its top three users and all signals in stand-out order."""
    latest = scores.groupBy(F.col("organization_id").alias("_l_org")).agg(F.max("run_date").alias("_l_date"))
    mine = scores.join(latest, (F.col("organization_id") == F.col("_l_org")) & (F.col("run_date") == F.col("_l_date")),
                       "left_semi")
    top = user_scores.where(F.col("rank_in_org") <= 3).groupBy(
        F.col("organization_id").alias("_u_org"), F.col("run_date").alias("_u_date")).agg(
        F.sort_array(F.collect_list(F.struct("rank_in_org", "user_id", "user_intent_score"))).alias("_u"))
    sig = reasons.groupBy(F.col("organization_id").alias("_s_org"), F.col("run_date").alias("_s_date")).agg(
        F.sort_array(F.collect_list(F.struct("standout_rank", "signal", "points", "pct_rank", "is_reason")))
        .alias("_s"))
    j = (orgs.select("organization_id")
         .join(mine.select(F.col("organization_id").alias("_m_org"), "run_date", "quadrant", "usage_score",
                           "buying_score", "intent_score"), F.col("organization_id") == F.col("_m_org"), "left")
         .join(top, (F.col("_m_org") == F.col("_u_org")) & (F.col("run_date") == F.col("_u_date")), "left")
         .join(sig, (F.col("_m_org") == F.col("_s_org")) & (F.col("run_date") == F.col("_s_date")), "left"))
    scored = F.col("_m_org").isNotNull()
    users_t = "array<struct<user_id:string,user_intent_score:bigint>>"
    sig_t = "array<struct<signal:string,points:double,pct_rank:double,is_reason:boolean>>"
    top_users = F.transform("_u", lambda x: F.struct(x["user_id"].alias("user_id"),
                                                     x["user_intent_score"].alias("user_intent_score")))
    signals = F.transform("_s", lambda x: F.struct(x["signal"].alias("signal"), x["points"].alias("points"),
                                                   x["pct_rank"].alias("pct_rank"), x["is_reason"].alias("is_reason")))
    return j.select(
        "organization_id", scored.alias("scored"), "run_date", "quadrant", "usage_score", "buying_score",
        "intent_score",
        F.when(scored, F.coalesce(top_users, F.array().cast(users_t))).cast(users_t).alias("top_users"),
        F.when(scored, F.coalesce(signals, F.array().cast(sig_t))).cast(sig_t).alias("signals"),
    )


def score_changes(scores: DataFrame) -> DataFrame:
    """Each score row beside the same organization's previous scored run.

    The window spans one organization's run dates only, a bounded partition.
    """
    w = Window.partitionBy("organization_id").orderBy("run_date")
    prev = scores.select(
        "organization_id", "run_date", "quadrant", "is_pqa",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag("quadrant").over(w).alias("prev_quadrant"),
        F.lag("usage_pct_rank").over(w).alias("prev_usage_pct_rank"),
        F.lag("buying_pct_rank").over(w).alias("prev_buying_pct_rank"),
        F.lag("is_pqa").over(w).alias("_prev_pqa"),
    )
    return prev.select(
        "organization_id", "run_date", "quadrant", "prev_run_date", "prev_quadrant", "prev_usage_pct_rank",
        "prev_buying_pct_rank",
        F.when(F.col("prev_run_date").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("quadrant") != F.col("prev_quadrant")).alias("quadrant_changed"),
        (F.col("is_pqa") & ~F.coalesce(F.col("_prev_pqa"), F.lit(False))).alias("became_pqa"),
    )


def list_movement(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """PQAs that entered or left the list since the previous scored date, with that list's calls."""
    dates = F.broadcast(previous_run_dates(scores).where(F.col("prev_run_date").isNotNull()))
    now = scores.where(F.col("is_pqa")).select("organization_id", "run_date")
    before = scores.where(F.col("is_pqa")).select(F.col("organization_id").alias("_p_org"),
                                                  F.col("run_date").alias("_p_date"))
    now_d = now.join(dates, "run_date")
    entered = now_d.join(before, (F.col("organization_id") == F.col("_p_org"))
                         & (F.col("prev_run_date") == F.col("_p_date")), "left_anti").withColumn("movement", F.lit("entered"))
    prev_d = before.join(dates, F.col("_p_date") == F.col("prev_run_date")).select(
        F.col("_p_org").alias("organization_id"), "run_date", "prev_run_date")
    left = prev_d.join(now.select(F.col("organization_id").alias("_n_org"), F.col("run_date").alias("_n_date")),
                       (F.col("organization_id") == F.col("_n_org")) & (F.col("run_date") == F.col("_n_date")),
                       "left_anti").withColumn("movement", F.lit("left"))
    moves = entered.unionByName(left)
    stats = outcomes.where(F.col("is_pqa")).groupBy(F.col("run_date").alias("_s_date")).agg(
        F.count(F.lit(1)).cast("long").alias("prev_list_size"),
        _count_if(F.col("was_called")).alias("prev_called_pqas"),
        _count_if(F.col("meeting_booked")).alias("prev_meetings"))
    j = moves.join(stats, F.col("prev_run_date") == F.col("_s_date"), "left")
    zero = F.lit(0).cast("long")
    return j.select("run_date", "organization_id", "movement", "prev_run_date",
                    F.coalesce("prev_list_size", zero).alias("prev_list_size"),
                    F.coalesce("prev_called_pqas", zero).alias("prev_called_pqas"),
                    F.coalesce("prev_meetings", zero).alias("prev_meetings"))


def review_window(outcomes: DataFrame, since: dt.date | None, until: dt.date | None,
                  days: int = 30) -> DataFrame:
    """A one-row frame with the review window: ``until`` defaults to the latest run date, ``since`` to 30 days before."""
    bounds = outcomes.agg(F.max("run_date").alias("_latest"))
    u = F.lit(until) if until else F.col("_latest")
    s = F.lit(since) if since else F.date_sub(u, days)
    return bounds.select(s.cast("date").alias("since"), u.cast("date").alias("until"))


def _in_window(outcomes: DataFrame, window: DataFrame) -> DataFrame:
    return outcomes.crossJoin(F.broadcast(window)).where(F.col("run_date").between(F.col("since"), F.col("until")))


def called_in_window(outcomes: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                     config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The called accounts whose run date lies in the review window."""
    return _in_window(outcomes, review_window(outcomes, since, until, config.review_days)).where(F.col("was_called"))


def review_totals(outcomes: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                  config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Totals of the call review over an inclusive window of run dates, and whether the evidence suffices."""
    window = review_window(outcomes, since, until, config.review_days)
    rows = _in_window(outcomes, window)
    agg = rows.agg(
        F.count(F.lit(1)).cast("long").alias("scored_orgs"), _count_if(F.col("is_pqa")).alias("pqa_orgs"),
        _count_if(F.col("was_called")).alias("called_orgs"),
        _count_if(F.col("was_called") & F.col("is_pqa")).alias("called_pqas"),
        _count_if(F.col("was_reached")).alias("reached_orgs"),
        _count_if(F.col("meeting_booked")).alias("meetings_booked"))
    j = window.crossJoin(agg)
    return j.select(
        "since", "until", "scored_orgs", "pqa_orgs", "called_orgs", "called_pqas", "reached_orgs",
        "meetings_booked",
        round_quotient(F.col("meetings_booked"), F.col("called_orgs"), 3).alias("meeting_rate"),
        (F.col("called_orgs") >= config.min_called).alias("enough_evidence"))


def review_breakdown(outcomes: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                     config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Called accounts of the window by PQA flag, by box and by outcome, with meeting rates (grouping sets)."""
    window = review_window(outcomes, since, until, config.review_days)
    called = _in_window(outcomes, window).where(F.col("was_called")).select(
        F.when(F.col("is_pqa"), "pqa").otherwise("not_pqa").alias("pqa"),
        F.col("quadrant").alias("box"), "outcome", "meeting_booked")
    grouped = called.groupingSets([["pqa"], ["box"], ["outcome"]], "pqa", "box", "outcome").agg(
        F.grouping_id("pqa", "box", "outcome").alias("gid"), F.count(F.lit(1)).alias("called"),
        F.count_if(F.col("meeting_booked")).alias("meetings"))
    dim = F.when(F.col("gid") == 3, "pqa").when(F.col("gid") == 5, "box").otherwise("outcome")
    value = F.when(F.col("gid") == 3, F.col("pqa")).when(F.col("gid") == 5, F.col("box")).otherwise(F.col("outcome"))
    return grouped.select(dim.alias("dimension"), value.alias("value"), F.col("called").cast("long"),
                          F.col("meetings").cast("long"),
                          round_quotient(F.col("meetings"), F.col("called"), 3).alias("meeting_rate"))


def signal_lift(outcomes: DataFrame, reasons: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Meeting rates of called accounts with and without each signal as a reason; "without" is total minus "with"."""
    window = review_window(outcomes, since, until, config.review_days)
    called = _in_window(outcomes, window).where(F.col("was_called")).select(
        "organization_id", "run_date", "meeting_booked")
    totals = called.agg(F.count(F.lit(1)).alias("_all"), _count_if(F.col("meeting_booked")).alias("_all_meet"))
    held = reasons.where(F.col("is_reason")).select("organization_id", "run_date", "signal").distinct()
    with_sig = called.join(held, ["organization_id", "run_date"]).groupBy("signal").agg(
        F.count(F.lit(1)).cast("long").alias("called_with"), _count_if(F.col("meeting_booked")).alias("meetings_with"))
    j = with_sig.crossJoin(F.broadcast(totals))
    return j.select(
        "signal", "called_with", "meetings_with",
        round_quotient(F.col("meetings_with"), F.col("called_with"), 3).alias("rate_with"),
        (F.col("_all") - F.col("called_with")).cast("long").alias("called_without"),
        (F.col("_all_meet") - F.col("meetings_with")).cast("long").alias("meetings_without"),
        round_quotient(F.col("_all_meet") - F.col("meetings_with"), F.col("_all") - F.col("called_with"), 3).alias("rate_without"))


def weight_proposals(proposals: DataFrame, weights: DataFrame, totals: DataFrame, lift: DataFrame) -> DataFrame:
    """Verdict per proposed weight change: the review gate first, then signal, range, change and rationale.

    ``proposals`` has signal, new_weight and rationale; ``totals`` is the one-row
    :func:`review_totals`. Live weights are never changed here.
    """
    rules = weights.select(F.col("behavior").alias("_w_sig"), F.col("weight").cast("int").alias("old_weight"))
    gate = totals.select(F.col("enough_evidence").alias("_gate"))
    rates = lift.select(F.col("signal").alias("_l_sig"), "rate_with", "rate_without")
    j = (proposals.join(rules, F.col("signal") == F.col("_w_sig"), "left").crossJoin(F.broadcast(gate))
         .join(rates, F.col("signal") == F.col("_l_sig"), "left"))
    new_w = F.col("new_weight").cast("double")
    rationale_len = F.length(F.trim(F.coalesce(F.col("rationale"), F.lit(""))))
    verdict = (F.when(~F.coalesce(F.col("_gate"), F.lit(False)), "gate_closed")
               .when(~F.coalesce(F.col("signal").rlike("^[a-z_]+$"), F.lit(False)) | F.col("_w_sig").isNull(),
                     "bad_signal")
               .when(~F.coalesce((new_w >= 0) & (new_w <= 20), F.lit(False)), "out_of_range")
               .when(new_w == F.col("old_weight").cast("double"), "unchanged")
               .when((rationale_len < 40) | (rationale_len > 2000), "bad_rationale")
               .otherwise("accepted"))
    return j.select("signal", "old_weight", new_w.alias("new_weight"), verdict.alias("verdict"), "rate_with",
                    "rate_without")


def revenue_opportunity(scores: DataFrame, outcomes: DataFrame, plans: tuple[str, ...] = ("free", "scale", "performance")
                        ) -> DataFrame:
    """Organizations, users and pipelines of the latest list by box, by box and plan, and in total (a rollup)."""
    latest = scores.agg(F.max("run_date").alias("_latest"))
    rows = scores.join(F.broadcast(latest), F.col("run_date") == F.col("_latest"), "left_semi")
    rolled = rows.rollup("quadrant", "plan_type").agg(
        F.count(F.lit(1)).cast("long").alias("orgs"), F.sum("n_users").cast("long").alias("users"),
        F.sum("pipelines_run").cast("long").alias("pipelines"), F.grouping_id().alias("_gid"))
    spark = scores.sparkSession
    frame = spark.createDataFrame(
        [(q, None, 1) for q in QUADRANTS] + [(q, p, 0) for q in QUADRANTS for p in plans] + [(None, None, 3)],
        "quadrant string, plan_type string, _gid int")
    full = frame.unionByName(rolled.select("quadrant", "plan_type", "_gid")).distinct()
    j = full.join(
        rolled.withColumnRenamed("quadrant", "_q").withColumnRenamed("plan_type", "_p").withColumnRenamed("_gid", "_g"),
        F.col("quadrant").eqNullSafe(F.col("_q")) & F.col("plan_type").eqNullSafe(F.col("_p"))
        & (F.col("_gid") == F.col("_g")), "left")
    pqa_calls = outcomes.join(F.broadcast(latest), F.col("run_date") == F.col("_latest"), "left_semi").where(
        F.col("is_pqa")).agg(_count_if(F.col("was_called")).alias("_called"),
                             _count_if(F.col("meeting_booked")).alias("_meet"))
    j = j.crossJoin(F.broadcast(pqa_calls))
    owner = F.create_map(*[x for k, v in QUADRANT_OWNERS.items() for x in (F.lit(k), F.lit(v))])
    zero = F.lit(0).cast("long")
    is_pqa_row = F.coalesce(F.col("quadrant") == "pqa", F.lit(False))
    return j.select(
        "quadrant", "plan_type", F.coalesce("orgs", zero).alias("orgs"), F.coalesce("users", zero).alias("users"),
        F.coalesce("pipelines", zero).alias("pipelines"), owner[F.col("quadrant")].alias("owner"),
        F.when(is_pqa_row, F.col("_called")).alias("called_pqas"), F.when(is_pqa_row, F.col("_meet")).alias("meetings"))


# The brief's fixed lines: the trial opener and the three goal openers rotated over the other accounts.
TRIAL_OPENER = "You started a trial with us. What did you want to find out?"
GOAL_OPENERS = (
    "What are you hoping to get done with your CI/CD setup this quarter?",
    "What would make this quarter a success for your engineering team?",
    "What is your team focused on shipping next?",
)
NO_REASON_WHY = "In the top third on both usage and buying."


def brief_rows(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Template brief line per call-list account: summary, why text, opener and logged outcome.

    Goal openers rotate over the non-trial accounts of a date in list order; the
    running count uses the exact distributed rank, not a window over the whole list.
    """
    trial = F.array_contains(F.col("reason_signals"), "start_trial")
    marked = calls.withColumn("_trial", trial).withColumn("_nt", (~F.col("_trial")).cast("int"))
    non_trial = rows_below(marked.where(~F.col("_trial")), ["run_date"], ["position"], "_k").select(
        F.col("run_date").alias("_k_date"), F.col("organization_id").alias("_k_org"), "_k")
    j = marked.join(non_trial, (F.col("run_date") == F.col("_k_date")) & (F.col("organization_id") == F.col("_k_org")),
                    "left")
    called = outcomes.where(F.col("was_called")).select(F.col("organization_id").alias("_o_org"),
                                                         F.col("run_date").alias("_o_date"), "outcome")
    j = j.join(called, (F.col("organization_id") == F.col("_o_org")) & (F.col("run_date") == F.col("_o_date")), "left")
    goal = F.element_at(F.array(*[F.lit(x) for x in GOAL_OPENERS]), (F.col("_k") % 3 + 1).cast("int"))
    return j.select(
        "run_date", "organization_id", "position",
        F.concat(F.col("list_size").cast("string"), F.lit(" accounts to call from the "),
                 F.date_format("run_date", "yyyy-MM-dd"), F.lit(" list, best first.")).alias("summary"),
        F.when(F.size("reasons") > 0, F.array_join("reasons", "\n")).otherwise(F.lit(NO_REASON_WHY)).alias("why"),
        F.when(F.col("_trial"), F.lit(TRIAL_OPENER)).otherwise(goal).alias("opener"),
        F.col("outcome").alias("logged_outcome"),
    )
