"""Where good accounts come from, how they start, who drives them, how steady their signals are, and which event fields can be trusted."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.config import EVENT_NAMES
from signalyard.operators.activation import previous_run_dates
from signalyard.operators.ranking import rows_below

SETUP_STEPS = ("signup", "connect_repository", "create_project", "first_pipeline")


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def _latest(scores: DataFrame) -> DataFrame:
    return scores.join(F.broadcast(scores.agg(F.max("run_date").alias("run_date"))), "run_date")


def acquisition_quality(users: DataFrame, scores: DataFrame) -> DataFrame:
    """Per user source, the organizations it brought in as they stand on the latest run date.

    An organization counts once in each source of its users, so only ``users`` and ``contacts`` add up to totals.
    """
    orgs = _latest(scores).select("organization_id", "is_pqa", "pipelines_run", "contact_user_id")
    per_org = users.join(orgs, "organization_id").groupBy("source", "organization_id").agg(
        F.count("*").alias("users"), F.max(F.col("is_pqa").cast("long")).alias("pqa"), F.max("pipelines_run").alias("pipelines_run"),
        F.max(F.coalesce(F.col("user_id") == F.col("contact_user_id"), F.lit(False)).cast("long")).alias("contact"))
    return per_org.groupBy("source").agg(
        F.sum("users").alias("users"), F.count("*").alias("orgs"), F.sum("pqa").alias("pqas"), F.sum("pipelines_run").alias("pipelines_run"),
        F.sum("contact").alias("contacts")).select("source", "users", "orgs", "pqas", _share("pqas", "orgs").alias("pqa_share"), "pipelines_run", "contacts")


def contact_coverage(scores: DataFrame, user_scores: DataFrame) -> DataFrame:
    """Per box and plan on the latest run date: organizations with a contact, and how many of their users score lower than the contact."""
    orgs = _latest(scores).select("organization_id", "run_date", "quadrant", "plan_type", "contact_user_id")
    people = user_scores.select("organization_id", "run_date", "user_id", "user_intent_score")
    contacts = orgs.join(people, ["organization_id", "run_date"]).where(F.col("user_id") == F.col("contact_user_id")).groupBy(
        "organization_id", "run_date").agg(F.max("user_intent_score").alias("best"))
    led = people.join(contacts, ["organization_id", "run_date"]).where(F.col("user_intent_score") < F.col("best")).groupBy(
        "organization_id").agg(F.count("*").alias("led"))
    has_contact = F.col("contact_user_id").isNotNull()
    return orgs.join(led, "organization_id", "left").groupBy("quadrant", "plan_type").agg(
        F.count("*").alias("orgs"), F.count_if(has_contact).alias("with_contact"),
        F.avg(F.when(has_contact, F.coalesce("led", F.lit(0)))).alias("avg_users_led")).select(
        "quadrant", "plan_type", "orgs", "with_contact", _share("with_contact", "orgs").alias("contact_share"), "avg_users_led")


def funnel_by_plan(organizations: DataFrame, clean: DataFrame, days: int = 30) -> DataFrame:
    """Per plan and setup step, the organizations with such an event within ``days`` of their creation; each step by itself."""
    events = clean.where(F.col("event_name").isin(*SETUP_STEPS)).select("organization_id", "event_name", "event_timestamp")
    age = F.unix_micros("event_timestamp") - F.unix_micros("created_at")
    keys = ["organization_id", "created_at"]
    done = organizations.select(*keys).distinct().join(events, "organization_id").where((age >= 0) & (age < days * 86_400_000_000)).groupBy(*keys).agg(
        *[F.max((F.col("event_name") == step).cast("long")).alias(step) for step in SETUP_STEPS])
    plans = organizations.join(done, keys, "left").groupBy(F.lower("plan_type").alias("plan_type")).agg(
        F.count("*").alias("orgs"), *[F.coalesce(F.sum(step), F.lit(0)).alias(step) for step in SETUP_STEPS])
    return plans.unpivot(["plan_type", "orgs"], list(SETUP_STEPS), "step", "reached").select(
        "plan_type", "step", "orgs", "reached", _share("reached", "orgs").alias("share"))


def signal_stability(reasons: DataFrame) -> DataFrame:
    """Per signal, how often a reason of one run date is still a reason of the same organization on the next."""
    following = previous_run_dates(reasons).where(F.col("prev_run_date").isNotNull()).select(
        F.col("prev_run_date").alias("run_date"), F.col("run_date").alias("next_date"))
    given = reasons.where("is_reason").select("organization_id", "signal", "run_date").distinct()
    again = given.select("organization_id", "signal", F.col("run_date").alias("next_date"), F.lit(1).alias("again"))
    counts = given.join(F.broadcast(following), "run_date").join(again, ["organization_id", "signal", "next_date"], "left").groupBy("signal").agg(
        F.count("*").alias("reasons"), F.count("again").alias("kept"))
    return reasons.select("signal").distinct().join(counts, "signal", "left").select(
        "signal", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("reasons", "kept")], _share("kept", "reasons").alias("share_kept"))


def behavior_order(clean: DataFrame) -> DataFrame:
    """For each two behaviours, how many users did both and which came first, by each user's earliest event of either.

    A user adds one row per pair of behaviours at most, whatever the number of events.
    """
    names = sorted(EVENT_NAMES)
    firsts = clean.where(F.col("user_id").isNotNull() & F.col("event_name").isin(*names)).groupBy("user_id", "event_name").agg(F.min("event_timestamp").alias("at"))
    own = firsts.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("event_name", "at"))).alias("own"))
    pairs = F.flatten(F.transform("own", lambda a: F.transform(
        F.filter("own", lambda b: b["event_name"] > a["event_name"]),
        lambda b: F.struct(a["event_name"].alias("behavior_a"), b["event_name"].alias("behavior_b"), a["at"].alias("a"), b["at"].alias("b")))))
    counts = own.select(F.inline(pairs)).groupBy("behavior_a", "behavior_b").agg(
        F.count("*").alias("users"), F.count_if(F.col("a") < F.col("b")).alias("a_first"), F.count_if(F.col("a") > F.col("b")).alias("b_first"),
        F.count_if(F.col("a") == F.col("b")).alias("same_time"))
    every = clean.sparkSession.createDataFrame(list(combinations(names, 2)), "behavior_a string, behavior_b string")
    return every.join(counts, ["behavior_a", "behavior_b"], "left").na.fill(0).withColumn("share_a_first", _share("a_first", "users"))


def buying_committees(scores: DataFrame, scored: DataFrame, high: tuple[int, int] = (2, 3)) -> DataFrame:
    """For each listed account, how many people show buying interest, and whether it stays listed without the keenest one.

    It stays if at least the share ``high`` of the other organizations of its run date score lower than its remaining points.
    """
    keys = ["organization_id", "run_date"]
    points = scored.where(F.col("in_org_score") & (F.col("family") == "buying")).groupBy(*keys, "user_id").agg(F.sum("weight").alias("points"))
    people = points.where("points > 0").groupBy(*keys).agg(
        F.count("*").alias("buyers"), F.min(F.struct((-F.col("points")).alias("p"), "user_id")).alias("top"))
    listed = scores.where("is_pqa").select(*keys, "buying_score").join(people, keys, "left").select(
        *keys, F.coalesce("buyers", F.lit(0).cast("long")).alias("buyers"), F.col("top.user_id").alias("top_user_id"),
        (-F.col("top.p") / F.col("buying_score")).alias("top_share"),
        (F.col("buying_score") + F.coalesce("top.p", F.lit(0))).alias("value"))
    values = scores.select("run_date", F.col("buying_score").alias("value"), F.lit(1).alias("n")).unionByName(
        listed.select("run_date", "value", F.lit(0).alias("n"))).groupBy("run_date", "value").agg(F.sum("n").alias("n"))
    below = rows_below(values, ["run_date"], ["value"], "below", "eligible", F.col("n")).drop("n")
    part, whole = high
    return listed.join(below, ["run_date", "value"]).select(
        *keys, "buyers", "top_user_id", "top_share", (whole * F.col("below") >= part * (F.col("eligible") - 1)).alias("stays_pqa"))


def event_field_trust(events: DataFrame, users: DataFrame, organizations: DataFrame, projects: DataFrame) -> DataFrame:
    """How often each field of the product events agrees with the record that it copies.

    A field is unknown where it is filled, but there is nothing to compare it with.
    """
    copied = ["organization_id", "country", "device_type", "source"]
    own = users.select("user_id", *[F.col(c).alias(f"user_{c}") for c in [*copied, "created_at"]])
    plans = organizations.select("organization_id", F.lower("plan_type").alias("org_plan_type"))
    owners = projects.select("project_id", F.col("organization_id").alias("project_owner"))
    joined = events.join(own, "user_id", "left").join(plans, "organization_id", "left").join(owners, "project_id", "left")
    agrees = {c: F.col(c) == F.col(f"user_{c}") for c in copied} | {
        "plan_type": F.lower("plan_type") == F.col("org_plan_type"), "project_id": F.col("organization_id") == F.col("project_owner"),
        "event_timestamp": F.col("event_timestamp") >= F.col("user_created_at")}
    counts = joined.agg(F.array(*[F.struct(
        F.lit(c).alias("field"), F.count("*").alias("events"), F.count_if(F.col(c).isNull()).alias("missing"),
        F.count_if(F.col(c).isNotNull() & agree.isNull()).alias("unknown"), F.count_if(F.col(c).isNotNull() & agree).alias("agree"),
        F.count_if(F.col(c).isNotNull() & ~agree).alias("disagree")) for c, agree in agrees.items()]).alias("fields"))
    compared = F.col("agree") + F.col("disagree")
    return counts.select(F.inline("fields")).withColumn("agreement", F.when(compared > 0, F.col("agree") / compared))
