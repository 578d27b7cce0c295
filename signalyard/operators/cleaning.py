"""Staging and cleaning of the raw inputs: typing, deduplication, filling and flags."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG, ScoringConfig
from signalyard.functions.frames import first_by_order, materialize
from signalyard.operators.ranking import null_safe_join

#: A user with more events of one name than this has them numbered day by day.
CROWDED = 100_000
#: Words of 64 bits that mark the hashes of repeated ids, at most.
REPEAT_WORDS = 1 << 20

ORG_COLUMNS = ["organization_id", "organization_name", "country", "plan_type", "created_at", "is_active"]
USER_COLUMNS = ["user_id", "organization_id", "country", "device_type", "source", "created_at"]
PROJECT_COLUMNS = ["project_id", "organization_id", "project_slug", "repo_provider", "repo_name",
                   "default_branch", "created_at"]
WORKFLOW_COLUMNS = ["workflow_id", "pipeline_id", "project_id", "organization_id", "workflow_name",
                    "created_at", "status", "duration_seconds"]
PIPELINE_COLUMNS = ["pipeline_id", "project_id", "organization_id", "created_at", "updated_at", "status",
                    "branch", "trigger_type"]
EVENT_COLUMNS = ["event_id", "user_id", "organization_id", "event_name", "event_timestamp", "project_id",
                 "plan_type", "country", "device_type", "source"]
CLEAN_EVENT_COLUMNS = ["event_id", "user_id", "organization_id", "organization_was_filled", "event_name",
                       "event_timestamp", "user_event_occurrence"]


def stage_organizations(raw: DataFrame) -> DataFrame:
    """Typed organizations, one row per stored row; also the organization dimension."""
    return raw.select(*ORG_COLUMNS)


def stage_users(raw: DataFrame) -> DataFrame:
    """Typed users, kept even when their organization does not exist."""
    return raw.select(*USER_COLUMNS)


def stage_projects(raw: DataFrame) -> DataFrame:
    """Typed projects, kept as delivered."""
    return raw.select(*PROJECT_COLUMNS)


def stage_workflows(raw: DataFrame) -> DataFrame:
    """Typed workflows; orphans stay for the checks to report."""
    return raw.select(*WORKFLOW_COLUMNS).withColumn("duration_seconds", F.col("duration_seconds").cast("int"))


def stage_jobs(raw: DataFrame) -> DataFrame:
    """Jobs with duration recomputed as stop minus start (half to even), the recorded value kept beside it."""
    seconds = (F.unix_micros("stopped_at") - F.unix_micros("started_at")).cast("double") / F.lit(1e6)
    return raw.select(
        "job_id", "workflow_id", "project_id", "organization_id", "job_name", "started_at", "stopped_at",
        "status",
        F.col("duration_seconds").cast("int").alias("duration_seconds_recorded"),
        F.bround(seconds, 0).cast("int").alias("duration_seconds"),
    )


def stage_pipelines(raw: DataFrame) -> DataFrame:
    """One row per pipeline id: the earliest delivered copy, ties broken on the other columns."""
    order = [("created_at", True), ("updated_at", True), ("status", True), ("project_id", True),
             ("organization_id", True), ("branch", True), ("trigger_type", True)]
    return first_by_order(raw, ["pipeline_id"], order, PIPELINE_COLUMNS).select(*PIPELINE_COLUMNS)


def stage_events(raw: DataFrame) -> DataFrame:
    """One row per event id, preferring a copy with a project, then the least values, nulls last."""
    order = [("project_id", True), ("user_id", True), ("organization_id", True), ("event_name", True),
             ("event_timestamp", True), ("plan_type", True), ("country", True), ("device_type", True),
             ("source", True)]
    return first_by_order(raw, ["event_id"], order, EVENT_COLUMNS).select(*EVENT_COLUMNS)


def _stage_stored(raw: DataFrame, key: str, columns: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``stage(raw)``, which keeps one row per ``key``: only rows whose key may occur more than once go through it.

    The keys are counted first, so all other rows pass without being shuffled or sorted. Every task holds one bit per hash of a
    repeated key, in a table of bounded size. A row that shares its bit with another is compared too, which does not change it.
    """
    place = F.xxhash64(key)
    word, bit = place.bitwiseAND(F.lit(REPEAT_WORDS - 1)), F.shiftrightunsigned(place, 58).cast("int")
    repeated = raw.groupBy(key).count().where("count > 1")
    marks = materialize(repeated.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")), "repeated-keys")
    marked = raw.withColumn("_word", word).join(F.broadcast(marks), "_word", "left").withColumn(
        "_again", F.col(key).isNull() | F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)))
    return marked.where(~F.col("_again")).select(*columns).unionByName(stage(marked.where("_again")))


def stage_stored_events(raw: DataFrame) -> DataFrame:
    """The rows of :func:`stage_events` for stored deliveries: only events that may have been delivered more than once are compared."""
    return _stage_stored(raw, "event_id", EVENT_COLUMNS, stage_events)


def stage_stored_pipelines(raw: DataFrame) -> DataFrame:
    """The rows of :func:`stage_pipelines` for stored deliveries: only pipelines that may have been delivered more than once are compared."""
    return _stage_stored(raw, "pipeline_id", PIPELINE_COLUMNS, stage_pipelines)


def stage_outcomes(raw: DataFrame) -> DataFrame:
    """Typed call outcomes: trimmed text, lower-case outcome, blank notes as null, strict test flag.

    The log time must be ``YYYY-MM-DD HH:MM:SS`` or its ISO form with ``T`` and an
    optional ``Z``; any other form fails the job rather than being guessed.
    """
    t = F.trim(F.col("logged_at_utc"))
    iso = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)$"
    text = F.regexp_replace(F.regexp_replace(t, "T", " "), "Z$", "")
    logged = F.when(t.rlike(iso), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))).otherwise(
        F.raise_error(F.concat(F.lit("unreadable outcome log time: "), F.coalesce(t, F.lit("null")))))
    note = F.trim(F.col("note"))
    return raw.select(
        F.trim("outcome_id").alias("outcome_id"),
        logged.cast("timestamp_ntz").alias("logged_at_utc"),
        F.trim("organization_id").alias("organization_id"),
        F.to_date(F.trim(F.col("run_date"))).alias("run_date"),
        F.lower(F.trim(F.col("outcome"))).alias("outcome"),
        F.when(note == "", F.lit(None)).otherwise(note).alias("note"),
        F.coalesce(F.lower(F.trim(F.col("is_test"))) == "true", F.lit(False)).alias("is_test"),
        F.trim("logged_by").alias("logged_by"),
    )


def number_events(staged: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Number each user's events of one name by time, then id: ``user_event_occurrence``, from 1.

    More than ``crowded`` events of one user and name are numbered inside each UTC day, and the events of earlier days are added
    from a table with one row per day. So the events of a bot user, however many, are spread over as many groups as they have days.
    """
    pair, keys = ["user_id", "event_name"], ["user_id", "event_name", "_day"]
    days = staged.withColumn("_day", F.floor(F.unix_micros("event_timestamp") / 86_400_000_000))
    many = materialize(staged.groupBy(*pair).count().where(F.col("count") > crowded).select(*pair), "crowded-users")
    earlier = Window.partitionBy(*pair).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(null_safe_join(days.select(*keys), many, pair).groupBy(*keys).agg(F.count("*").alias("_events")).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_events").over(earlier), F.lit(0)).alias("_before")), "earlier-days")
    placed = days.join(before, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], "left")
    inside = F.row_number().over(Window.partitionBy(*pair, "_of__day").orderBy("event_timestamp", "event_id"))
    return placed.withColumn("user_event_occurrence", (inside + F.coalesce("_before", F.lit(0))).cast("int")).select(
        *staged.columns, "user_event_occurrence")


def flag_events(staged: DataFrame, users: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill missing organizations from the user and flag name, data period and one-time repeats.

    Occurrences are numbered over all staged events, before any filter, so a trial
    scores only when it is the user's first.
    """
    owners = users.select(F.col("user_id").alias("_u_id"), F.col("organization_id").alias("_u_org"))
    filled = number_events(staged).join(owners, F.col("user_id") == F.col("_u_id"), "left")
    repeat = F.col("event_name").isin(*config.one_time_events) & (F.col("user_event_occurrence") > 1)
    return filled.select(
        "event_id", "user_id",
        F.coalesce(F.col("organization_id"), F.col("_u_org")).alias("organization_id"),
        F.col("organization_id").isNull().alias("organization_was_filled"),
        "event_name",
        F.when(F.col("event_name").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("event_name").isin(*config.event_names)).alias("is_valid_event_name"),
        "event_timestamp",
        (F.col("event_timestamp") < F.lit(config.data_cutoff)).alias("is_within_data_period"),
        "user_event_occurrence", repeat.alias("is_repeat_of_one_time_event"),
        "project_id", "plan_type", "country", "device_type", "source",
    )


def clean_events(flagged: DataFrame) -> DataFrame:
    """Valid, in-period events that are not repeats of one-time events; a null flag excludes."""
    keep = (F.col("is_valid_event_name") & F.col("is_within_data_period")
            & ~F.col("is_repeat_of_one_time_event"))
    return flagged.where(F.coalesce(keep, F.lit(False))).select(*CLEAN_EVENT_COLUMNS)


def user_dimension(users: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each user with the current plan of their organization, as stored."""
    plans = orgs.select(F.col("organization_id").alias("_o_id"), F.col("plan_type").alias("organization_plan_type"))
    return users.join(plans, users["organization_id"] == plans["_o_id"], "left").select(
        *USER_COLUMNS, "organization_plan_type")
