"""Builders of small hand-made tables for tests, written as Parquet like the stored ones."""

import datetime as dt

from signalyard.schemas import TABLE_SCHEMAS

UTC = dt.timezone.utc

# The default rulebook: setup events 0, user-only usage 1, shared usage 1/3/10, buying 2/5, pipelines 1.
DEFAULT_RULES = [
    ("signup", "event", "setup", 0, False, False, "Signed up"),
    ("connect_repository", "event", "setup", 0, False, False, "Connected a repository"),
    ("create_project", "event", "setup", 0, False, False, "Created a project"),
    ("first_pipeline", "event", "setup", 0, False, False, "First pipeline"),
    ("run_workflow", "event", "usage", 1, False, True, "Ran a workflow"),
    ("run_test", "event", "usage", 1, False, True, "Ran tests"),
    ("successful_pipeline", "event", "usage", 1, False, True, "Pipeline succeeded"),
    ("failed_pipeline", "event", "usage", 1, False, True, "Pipeline failed"),
    ("view_docs", "event", "usage", 1, True, True, "Read the docs"),
    ("invite_member", "event", "usage", 3, True, True, "Invited a teammate"),
    ("use_parallelism", "event", "usage", 10, True, True, "Used parallelism"),
    ("visit_pricing", "event", "buying", 2, True, True, "Visited pricing"),
    ("start_trial", "event", "buying", 5, True, True, "Started a trial"),
    ("pipelines_run", "ci", "usage", 1, True, False, "Pipelines run"),
]


def ts(day: str, hms: str = "12:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hms}").replace(tzinfo=UTC)


def write_tables(spark, folder, tables: dict) -> str:
    """Write each table's rows with its stored schema under ``folder``; missing tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, DEFAULT_RULES if name == "signal_weights" else [])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def event(event_id, user, org, name, when, project="prj_1"):
    return (event_id, user, org, name, when, project, None, None, None, None)
