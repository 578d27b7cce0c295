"""Frozen parameters of the scoring model and the value sets the checks use."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The thirteen valid product event names, in their canonical order.
EVENT_NAMES: tuple[str, ...] = (
    "signup", "visit_pricing", "view_docs", "connect_repository", "create_project",
    "first_pipeline", "run_workflow", "run_test", "successful_pipeline", "failed_pipeline",
    "invite_member", "use_parallelism", "start_trial",
)

# Events that count once per user; later occurrences are repeats.
ONE_TIME_EVENTS: tuple[str, ...] = ("signup", "first_pipeline", "start_trial")

# Call outcomes a sales rep may log.
OUTCOMES: tuple[str, ...] = ("meeting_booked", "not_now", "wrong_person", "already_talking", "no_reply")

# Accepted value sets of the staged columns.
PLAN_TYPES = ("free", "performance", "scale", "enterprise")
COUNTRIES = ("AM", "AU", "BR", "CA", "DE", "FR", "GB", "IN", "IR", "NL", "SE", "US")
DEVICE_TYPES = ("mobile", "laptop", "desktop")
USER_SOURCES = ("referral", "google", "direct", "github", "docs", "organic")
REPO_PROVIDERS = ("github", "bitbucket", "gitlab")
DEFAULT_BRANCHES = ("main", "master", "develop")
PIPELINE_STATUSES = ("success", "failed", "canceled", "on_hold")
TRIGGER_TYPES = ("webhook", "scheduled", "manual", "api", "push")
PIPELINE_BRANCHES = ("main", "feature/api", "release", "develop", "feature/auth")
WORKFLOW_NAMES = ("lint", "test", "integration-tests", "deploy", "build-and-test")
RUN_STATUSES = ("success", "failed", "canceled", "running")

# Display status of each box, and the team that owns it.
QUADRANTS = ("pqa", "heavy_user", "tyre_kicker", "not_now")
QUADRANT_LABELS = {"pqa": "PQA", "heavy_user": "Heavy user", "tyre_kicker": "Tyre kicker", "not_now": "Not now"}
QUADRANT_OWNERS = {"pqa": "Sales", "heavy_user": "Product", "tyre_kicker": "Product / onboarding", "not_now": "Nobody"}

DEFAULT_RUN_DATES: tuple[dt.date, ...] = (
    dt.date(2026, 8, 10), dt.date(2026, 8, 17), dt.date(2026, 8, 24), dt.date(2026, 8, 31),
)


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters of one scoring build.

    run_dates: the Mondays being scored; each has its own trailing window.
    window_days: window length in whole UTC days, ending with the run date.
    data_cutoff: events at or after this instant are outside the data period.
    high_threshold: a percent rank at or above it is "high" (compared as a double).
    max_reasons: how many stand-out signals may become reasons.
    pipeline_rule: behaviour name of the CI rule that counts pipelines.
    """

    run_dates: tuple[dt.date, ...] = DEFAULT_RUN_DATES
    window_days: int = 90
    data_cutoff: dt.datetime = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    high_threshold: float = 2 / 3
    max_reasons: int = 3
    event_names: tuple[str, ...] = EVENT_NAMES
    one_time_events: tuple[str, ...] = ONE_TIME_EVENTS
    pipeline_rule: str = "pipelines_run"
    score_version: str = "v0"
    score_label: str = "v0, unvalidated"
    org_id_pattern: str = r"^org_[0-9]{9}$"
    max_note_length: int = 300
    min_called: int = 30
    review_days: int = 30
    task_due_days: int = 7
    scoring_tool_prefix: str = "mcp__signals__"
    banned_name: str = "Brightforge"
    evidence_target: float = 95.0
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def with_run_dates(self, run_dates) -> "ScoringConfig":
        """The same configuration over other run dates; repeated dates count once."""
        dates = tuple(sorted({_as_date(d) for d in run_dates}))
        return ScoringConfig(**{**self.__dict__, "run_dates": dates})


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


DEFAULT_CONFIG = ScoringConfig()
