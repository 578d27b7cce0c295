"""What call outcomes say about the score: odds per signal, ranking power, follow-up of tasks, and the effect of new weights."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.functions.frames import materialize
from signalyard.operators.ranking import rows_below
from signalyard.operators.reports import called_in_window
from signalyard.operators.scoring import pick_contacts, place_in_boxes, usage_score

#: Weight of the squared coefficients beside the mean loss: keeps the odds finite when few accounts were called.
PENALTY = 0.005
SCORES = ("usage_score", "buying_score", "intent_score")


def meeting_odds(outcomes: DataFrame, reasons: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                 config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per signal, by how much the odds of a meeting rise from its lowest to its highest rank, the other signals being equal.

    A logistic regression over all called accounts of the review window, on their percent rank in each signal. The penalty also
    holds for the intercept, which is therefore the coefficient of a constant feature. Every account comes twice, the second time with
    its features negated and its outcome turned around: that leaves the fit as it is, but no feature is constant, as
    the solver would ignore one. Returns signal, odds_ratio, called, meetings; no rows without called accounts.
    """
    spark = outcomes.sparkSession
    signals = [r["signal"] for r in reasons.select("signal").distinct().orderBy("signal").collect()]  # at most one per rule
    called = called_in_window(outcomes, since, until, config).select(
        "organization_id", "run_date", F.col("meeting_booked").cast("double").alias("label"))
    wide = reasons.groupBy("organization_id", "run_date").agg(
        F.lit(1.0).alias("always"), *[F.coalesce(F.max(F.when(F.col("signal") == s, F.col("pct_rank"))), F.lit(0.0)).alias(f"rank_{s}") for s in signals])
    rows = materialize(called.join(wide, ["organization_id", "run_date"]), "called-accounts")
    totals = rows.agg(F.count("*").alias("called"), F.sum("label").cast("long").alias("meetings")).first()
    if not totals["called"]:
        return spark.createDataFrame([], "signal string, odds_ratio double, called bigint, meetings bigint")
    features = ["always", *[f"rank_{s}" for s in signals]]
    mirrored = rows.select((1 - F.col("label")).alias("label"), *[(-F.col(c)).alias(c) for c in features])
    both = VectorAssembler(inputCols=features, outputCol="features").transform(rows.select("label", *features).unionByName(mirrored))
    fit = LogisticRegression(regParam=2 * PENALTY, fitIntercept=False, standardization=False, tol=1e-10, maxIter=500).fit(both)
    found = [(s, math.exp(b), totals["called"], totals["meetings"]) for s, b in zip(signals, fit.coefficients.tolist()[1:])]
    return spark.createDataFrame(found, "signal string, odds_ratio double, called bigint, meetings bigint")


def score_validation(outcomes: DataFrame, scores: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                     config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per score, how often a called account with a meeting scores higher than one without (ties count one half).

    No pairs are made: accounts are counted per distinct score, and each score's meetings are held against the number of
    accounts below it. Returns score, called, meetings, concordance, enough_evidence, a row for each score in any case.
    """
    called = called_in_window(outcomes, since, until, config).select("organization_id", "run_date", "meeting_booked")
    values = called.join(scores.select("organization_id", "run_date", *SCORES), ["organization_id", "run_date"]).select(
        "meeting_booked", F.explode(F.array(*[F.struct(F.lit(s).alias("score"), F.col(s).alias("value")) for s in SCORES])).alias("s"))
    meeting = F.col("meeting_booked").cast("long")
    counts = values.groupBy("s.score", "s.value").agg(F.sum(meeting).alias("with"), F.sum(1 - meeting).alias("without"))
    placed = rows_below(counts, ["score"], ["value"], "below", "all_without", F.col("without"))
    higher = F.sum(F.col("with") * (F.col("below") + F.col("without") / 2))
    per = placed.groupBy("score").agg(
        F.sum(F.col("with") + F.col("without")).alias("called"), F.sum("with").alias("meetings"),
        F.try_divide(higher, (F.sum("with") * F.max("all_without")).cast("double")).alias("concordance"))
    names = outcomes.sparkSession.createDataFrame([(s,) for s in SCORES], "score string")
    n = F.coalesce("called", F.lit(0)).cast("long")
    return names.join(per, "score", "left").select(
        "score", n.alias("called"), F.coalesce("meetings", F.lit(0)).cast("long").alias("meetings"), "concordance",
        (n >= config.min_called).alias("enough_evidence"))


def task_follow_up(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each call task with the first call made for it, its latest outcome, and whether the call came in time.

    A task's calls are the real outcomes of its organization for its run date or a later one. Outcomes are first reduced to one row
    per organization and date. One pass over those and the tasks, from the latest date to the earliest, then carries the
    earliest and the latest call along, so tasks and calls are never paired.
    """
    call = F.struct("logged_at_utc", "outcome_id", "outcome")
    calls = outcomes.where(~F.col("is_test") & F.col("run_date").isNotNull()).groupBy("organization_id", "run_date").agg(
        F.min("logged_at_utc").alias("first"), F.max(call).alias("last"))
    rows = tasks.select("organization_id", "run_date", "task_key", "due_date").unionByName(calls, allowMissingColumns=True)
    since = Window.partitionBy("organization_id").orderBy(F.desc("run_date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumns({"first_called_at": F.min("first").over(since), "latest": F.max("last").over(since)}).where("task_key IS NOT NULL")
    status = (F.when(F.col("first_called_at").isNull(), "not_called")
              .when(F.to_date("first_called_at") <= F.col("due_date"), "on_time").otherwise("late"))
    return found.select("task_key", "organization_id", "run_date", "due_date", "first_called_at", F.col("latest.outcome").alias("outcome"),
                        status.alias("status"))


def preview_weight_changes(proposals: DataFrame, weights: DataFrame, users: DataFrame, scores: DataFrame, scored: DataFrame,
                           run_date: dt.date, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each proposed weight would do to the call list of ``run_date``, one row per proposal.

    ``proposals`` (signal, new_weight) has a rule of the rulebook and its new weight; each is applied alone to the live rules. Events
    are counted once per organization or user and event name. A proposal then only adds its change of weight times the count
    of its signal, and all proposals are ranked in one pass. Returns signal, old_weight, new_weight, pqas_before, pqas_after,
    entered, left_list, box_changes, contact_changes.
    """
    rule = weights.select(F.col("behavior").alias("signal"), F.col("weight").alias("old_weight"), "source", "family", "in_org_score", "in_user_score")
    changes = F.broadcast(proposals.join(rule, "signal").withColumn("change", F.col("new_weight") - F.col("old_weight")))  # at most one per rule
    by_event = F.col("source") == "event"
    pipeline_rule = (F.col("source") == "ci") & (F.col("signal") == config.pipeline_rule)
    on_date = scored.where(F.col("run_date") == F.lit(run_date))
    live = scores.where(F.col("run_date") == F.lit(run_date))
    zero = F.lit(0)

    def effect(counts, flag: str, family: str):
        """The points that a proposal adds to a family, from a map of event counts by name."""
        own = by_event & F.col(flag) & (F.col("family") == family)
        return F.when(own, F.col("change") * F.coalesce(counts[F.col("signal")], zero)).otherwise(zero)

    def counted(key: str, flag: str) -> DataFrame:
        """Each organization's or user's events by name (at most as many as there are rules), points and latest event."""
        names = on_date.where(F.col(flag) & F.col(key).isNotNull()).groupBy(key, "event_name").agg(
            F.count("*").alias("n"), F.max("event_timestamp").alias("_last"),
            F.sum(F.when(F.col("family").isin("usage", "buying"), F.col("weight")).otherwise(0)).alias("_points"))
        return names.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("event_name", "n"))).alias("counts"),
                                      F.max("_last").alias("_last"), F.sum("_points").alias("_points"))

    people = counted("user_id", "in_user_score").crossJoin(changes).select(
        "user_id", "signal", "_last", (F.col("_points") + effect(F.col("counts"), "in_user_score", "usage")
                                       + effect(F.col("counts"), "in_user_score", "buying")).alias("_score"))
    contacts = pick_contacts(users, people, ["signal"]).withColumnRenamed("contact_user_id", "new_contact")

    pipeline_weight = weights.where((F.col("behavior") == config.pipeline_rule) & (F.col("source") == "ci")).agg(F.max("weight").alias("pipeline_weight"))
    base = live.join(counted("organization_id", "in_org_score").select("organization_id", "counts"), "organization_id", "left")
    pipeline_points = F.col("pipelines_run") * (F.col("pipeline_weight") + F.when(pipeline_rule, F.col("change")).otherwise(zero))
    event_points = F.col("event_usage_points") + effect(F.col("counts"), "in_org_score", "usage")
    rescored = base.crossJoin(changes).crossJoin(F.broadcast(pipeline_weight)).select(
        "signal", "organization_id", F.col("is_pqa").alias("was_pqa"), F.col("quadrant").alias("old_quadrant"), F.col("contact_user_id").alias("old_contact"),
        usage_score(pipeline_points, event_points, F.col("n_users")).alias("usage_score"),
        (F.col("buying_score") + effect(F.col("counts"), "in_org_score", "buying")).alias("buying_score"))
    compared = place_in_boxes(materialize(rescored, "rescored"), ["signal"], config).join(contacts, ["signal", "organization_id"], "left")
    count = lambda condition: F.count_if(condition).alias
    totals = compared.groupBy("signal").agg(
        count(F.col("was_pqa"))("pqas_before"), count(F.col("is_pqa"))("pqas_after"),
        count(F.col("is_pqa") & ~F.col("was_pqa"))("entered"), count(F.col("was_pqa") & ~F.col("is_pqa"))("left_list"),
        count(F.col("quadrant") != F.col("old_quadrant"))("box_changes"),
        count(~F.col("new_contact").eqNullSafe(F.col("old_contact")))("contact_changes"))
    return changes.join(totals, "signal", "left").select(
        "signal", F.col("old_weight").cast("int"), F.col("new_weight").cast("int"), *[F.coalesce(c, zero).cast("long").alias(c) for c in totals.columns[1:]])
