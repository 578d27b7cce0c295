"""Explicit schemas of the stored tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, B, I, L, D = T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.LongType(), T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "organizations": _schema(("organization_id", S), ("organization_name", S), ("country", S),
                             ("plan_type", S), ("created_at", TS), ("is_active", B)),
    "users": _schema(("user_id", S), ("organization_id", S), ("country", S), ("device_type", S),
                     ("source", S), ("created_at", TS)),
    "product_events": _schema(("event_id", S), ("user_id", S), ("organization_id", S), ("event_name", S),
                              ("event_timestamp", TS), ("project_id", S), ("plan_type", S), ("country", S),
                              ("device_type", S), ("source", S)),
    "projects": _schema(("project_id", S), ("organization_id", S), ("project_slug", S), ("repo_provider", S),
                        ("repo_name", S), ("default_branch", S), ("created_at", TS)),
    "pipelines": _schema(("pipeline_id", S), ("project_id", S), ("organization_id", S), ("created_at", TS),
                         ("updated_at", TS), ("status", S), ("branch", S), ("trigger_type", S)),
    "workflows": _schema(("workflow_id", S), ("pipeline_id", S), ("project_id", S), ("organization_id", S),
                         ("workflow_name", S), ("created_at", TS), ("status", S), ("duration_seconds", I)),
    "jobs": _schema(("job_id", S), ("workflow_id", S), ("project_id", S), ("organization_id", S),
                    ("job_name", S), ("started_at", TS), ("stopped_at", TS), ("status", S),
                    ("duration_seconds", I)),
    "signal_weights": _schema(("behavior", S), ("source", S), ("family", S), ("weight", I),
                              ("in_org_score", B), ("in_user_score", B), ("description", S)),
    "pqa_outcomes": _schema(("outcome_id", S), ("logged_at_utc", S), ("organization_id", S), ("run_date", S),
                            ("outcome", S), ("note", S), ("is_test", S), ("logged_by", S)),
    "transcript_lines": _schema(("session_id", S), ("line_no", L), ("line", S)),
    "run_records": _schema(("file_name", S), ("body", S)),
    "brief_drafts": _schema(("organization_id", S), ("run_date", D), ("summary", S), ("why", S),
                            ("opener", S), ("drafted_at", TS)),
    "written_briefs": _schema(
        ("brief_id", L), ("run_date", D), ("written_at", TS),
        ("steps", T.ArrayType(_schema(("name", S), ("result", S), ("error", B)))), ("summary", S),
        ("accounts", T.ArrayType(_schema(("organization_id", S), ("why", S), ("opener", S))))),
}

RAW_TABLES = ("organizations", "users", "product_events", "projects", "pipelines", "workflows", "jobs")

OUTCOME_LOG_COLUMNS = ("outcome_id", "logged_at_utc", "organization_id", "run_date", "outcome", "note",
                       "is_test", "logged_by")
