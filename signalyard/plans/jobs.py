"""Runnable jobs: one function per query, each taking a Spark session and a data folder.

Every function reads the stored tables under ``folder`` (``<folder>/<table>.parquet``),
and returns a DataFrame. Jobs that publish a table write its next version under the lasting
folder of ``published_root`` and return what they published, or their report.
"""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG
from signalyard.functions.frames import materialize
from signalyard.operators import accounts
from signalyard.operators import activation as A
from signalyard.operators import ci
from signalyard.operators import diagnostics as D
from signalyard.operators import evidence as E
from signalyard.operators import grading as G
from signalyard.operators import metrics as M
from signalyard.operators import quality as Q
from signalyard.operators import reports as R
from signalyard.plans import brief, refresh
from signalyard.plans.build import ScoreBuild
from signalyard.session import published_root
from signalyard.sources import ingest, outcome_log
from signalyard.sources.marts import is_published, publish, publish_csv, read_published
from signalyard.streaming import clean_events as stream_clean
from signalyard.streaming import outcomes as stream_outcomes

SIGNAL_POINT_COLUMNS = ["organization_id", "run_date", "signal", "family", "weight", "n_users", "is_pqa",
                        "event_count", "points", "last_seen_at"]


def _build(spark: SparkSession, folder: str) -> ScoreBuild:
    return ScoreBuild.open(spark, folder, DEFAULT_CONFIG)


def _publish(spark: SparkSession, folder: str, mart: str, df: DataFrame, by_date: bool = False) -> DataFrame:
    return publish(df, f"{published_root(spark, folder)}/marts/{mart}", by_date)


# ---- staging and cleaning

def staged_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations typed as stored; also the organization dimension."""
    return _build(spark, folder).organizations


def staged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users typed as stored."""
    return _build(spark, folder).users


def staged_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects typed as stored."""
    return _build(spark, folder).projects


def staged_workflows(spark: SparkSession, folder: str) -> DataFrame:
    """Workflows typed as stored."""
    return _build(spark, folder).workflows


def staged_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with recomputed durations."""
    return _build(spark, folder).jobs


def staged_ci_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Pipelines, earliest copy of each id."""
    return _build(spark, folder).pipelines


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Product events, one row per event id."""
    return _build(spark, folder).staged_events


def staged_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call outcome log."""
    return _build(spark, folder).outcomes


def flagged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events with filled organizations and cleaning flags."""
    return _build(spark, folder).flagged_events


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clean product event log, published."""
    return _publish(spark, folder, "clean_events", _build(spark, folder).clean_events)


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Users with their organization's current plan."""
    return _build(spark, folder).user_dimension


# ---- behaviour and scoring

def user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).user_behavior


def org_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).org_behavior


def scored_events(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).scored_events


def user_intent_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored user and run date, published by run date."""
    return _publish(spark, folder, "user_intent_scores", _build(spark, folder).user_scores, by_date=True)


def org_intent_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored organization and run date with its box, published by run date."""
    return _publish(spark, folder, "org_intent_scores", _build(spark, folder).org_scores, by_date=True)


def signal_points(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).signal_points.select(*SIGNAL_POINT_COLUMNS)


def signal_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Signals of each scored organization with their points and reasons, published by run date."""
    return _publish(spark, folder, "signal_reasons", _build(spark, folder).signal_reasons, by_date=True)


def org_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Scored organizations with their latest call outcome, published by run date."""
    return _publish(spark, folder, "org_outcomes", _build(spark, folder).org_outcomes, by_date=True)


# ---- activation

def crm_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account fields for the CRM, published whole."""
    b = _build(spark, folder)
    return _publish(spark, folder, "crm_accounts", A.crm_accounts(b.org_scores, b.signal_reasons, b.config))


def product_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user fields for product analytics, published whole."""
    b = _build(spark, folder)
    return _publish(spark, folder, "product_users", A.product_users(b.user_scores, b.org_scores))


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return A.assign_cohorts(A.product_users(b.user_scores, b.org_scores))


def new_account_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """A call task per new PQA. The published tasks are upserted by key, so a rerun makes no second task."""
    b = _build(spark, folder)
    tasks = materialize(A.new_account_tasks(b.org_scores, b.signal_reasons, b.config), "account-tasks")
    path = f"{published_root(spark, folder)}/marts/new_account_tasks"
    known = tasks
    if is_published(spark, path):
        known = tasks.unionByName(read_published(spark, path, tasks.schema).join(tasks, "task_key", "left_anti"))
    publish(known, path)
    return tasks


# ---- metrics

def org_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.org_metrics(_build(spark, folder).org_scores)


def user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.user_metrics(_build(spark, folder).user_scores)


def event_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.event_metrics(_build(spark, folder).clean_events)


def reason_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.reason_metrics(_build(spark, folder).signal_reasons)


def outcome_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.outcome_metrics(_build(spark, folder).org_outcomes)


def metric_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return M.metric_time_series(_build(spark, folder).clean_events, "month")


def pinned_snapshot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.pinned_snapshot_metrics(_build(spark, folder).org_scores)


def user_metrics_by_org(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return M.user_metrics_by_org(b.user_scores, b.org_scores)


def org_metrics_by_signal(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return M.org_metrics_by_signal(b.org_scores, b.signal_reasons)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_daily_active_users(_build(spark, folder).clean_events)


def serving_marts(b: ScoreBuild) -> dict[str, DataFrame]:
    """The five metric views over one build."""
    return {"org_scores": b.org_scores.withColumn("score_version", F.lit(b.config.score_version)),
            "user_scores": b.user_scores, "events": b.clean_events, "signal_reasons": b.signal_reasons,
            "outcomes": b.org_outcomes}


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    """A sample named-metric request: PQA counts and meeting rate by box for called accounts' plans."""
    b = _build(spark, folder)
    return M.metric_query(
        serving_marts(b), measures=["outcomes.scored_orgs", "outcomes.called_orgs", "outcomes.meeting_rate"],
        dimensions=["outcomes.run_date", "outcomes.quadrant"],
        filters=[M.MetricFilter("outcomes.plan_type", "notEquals", ("enterprise",))],
        order=[("outcomes.run_date", True), ("outcomes.scored_orgs", False)])


# ---- reports

def scored_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    return R.scored_run_dates(_build(spark, folder).org_scores)


def call_list(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.call_list(b.org_scores, b.signal_reasons)


def account_explanations(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.account_explanations(b.organizations, b.org_scores, b.user_scores, b.signal_reasons)


def score_changes(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_changes(_build(spark, folder).org_scores)


def list_movement(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.list_movement(b.org_scores, b.org_outcomes)


def review_totals(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.review_totals(b.org_outcomes, config=b.config)


def review_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.review_breakdown(b.org_outcomes, config=b.config)


def signal_lift(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.signal_lift(b.org_outcomes, b.signal_reasons, config=b.config)


def revenue_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.revenue_opportunity(b.org_scores, b.org_outcomes)


def brief_rows(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return R.brief_rows(R.call_list(b.org_scores, b.signal_reasons), b.org_outcomes)


def meeting_odds(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each signal goes with a booked meeting, all signals weighed together."""
    b = _build(spark, folder)
    return E.meeting_odds(b.org_outcomes, b.signal_reasons, config=b.config)


def score_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well each score ranks called accounts with a meeting above those without."""
    b = _build(spark, folder)
    return E.score_validation(b.org_outcomes, b.org_scores, config=b.config)


def task_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each call task was followed by a call, and in time."""
    b = _build(spark, folder)
    return E.task_follow_up(A.new_account_tasks(b.org_scores, b.signal_reasons, b.config), b.outcomes)


# ---- accounts

def acquisition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations, accounts to call and pipelines per source that users came from."""
    b = _build(spark, folder)
    return accounts.acquisition_quality(b.users, b.org_scores)


def contact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of organizations with a contact per box and plan, and the contact's lead."""
    b = _build(spark, folder)
    return accounts.contact_coverage(b.org_scores, b.user_scores)


def funnel_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Share of organizations per plan that reach each setup step in their first 30 days."""
    b = _build(spark, folder)
    return accounts.funnel_by_plan(b.organizations, b.clean_events)


def signal_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How often each signal stays a reason from one run date to the next."""
    return accounts.signal_stability(_build(spark, folder).signal_reasons)


def behavior_order(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each two behaviours users show first."""
    return accounts.behavior_order(_build(spark, folder).clean_events)


def buying_committees(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each listed account's buying interest rests on one person."""
    b = _build(spark, folder)
    return accounts.buying_committees(b.org_scores, b.scored_events)


# ---- diagnostics

def event_field_trust(spark: SparkSession, folder: str) -> DataFrame:
    """How far each field of the product events agrees with the record that it copies."""
    b = _build(spark, folder)
    return accounts.event_field_trust(b.staged_events, b.users, b.organizations, b.projects)


def ci_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate, run time and job time of CI pipelines per organization and month."""
    b = _build(spark, folder)
    return ci.ci_run_times(b.pipelines, b.workflows, b.jobs)


def reason_ranking_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return D.reason_ranking_comparison(_build(spark, folder).signal_reasons)


def plan_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return D.plan_crosscheck(b.organizations, b.users, b.clean_events, b.weights, config=b.config)


def score_headcount_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return D.score_headcount_correlation(_build(spark, folder).org_scores)


def usage_headcount_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return D.usage_headcount_correlation(_build(spark, folder).org_scores)


def event_ci_correlation(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return D.event_ci_correlation(b.org_behavior, b.pipelines, b.workflows)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return D.cleaning_funnel(b.tables.product_events, b.flagged_events)


def behavior_coverage(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return D.behavior_coverage(b.clean_events, b.users, b.config)


def consistency_profile(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return D.consistency_profile(b.projects, b.pipelines, b.workflows, b.jobs, b.staged_events)


# ---- data quality

class CheckTables(dict):
    """Every table a check may name, under its check name. A table is computed when a check first asks for it."""

    def __init__(self, build: ScoreBuild):
        super().__init__()
        self.build = build

    def __missing__(self, name: str) -> DataFrame:
        source = {"pipelines": "tables.pipelines", "product_events": "tables.product_events", "staged_ci_runs": "pipelines",
                  "staged_workflows": "workflows", "staged_jobs": "jobs", "staged_outcomes": "outcomes", "signal_weights": "weights",
                  "org_intent_scores": "org_scores", "user_intent_scores": "user_scores"}.get(name, name)
        self[name] = attrgetter(source)(self.build)
        return self[name]


def check_tables(b: ScoreBuild) -> CheckTables:
    return CheckTables(b)


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.not_null(check_tables(_build(spark, folder)), Q.NOT_NULL_TARGETS)


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_keys(check_tables(_build(spark, folder)), Q.DUPLICATE_TARGETS)


def key_combination_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.key_combinations(check_tables(_build(spark, folder)), Q.KEY_COMBINATION_TARGETS)


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.accepted_values(check_tables(_build(spark, folder)), Q.ACCEPTED_VALUE_TARGETS)


def orphan_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.relationships(check_tables(_build(spark, folder)), Q.RELATIONSHIP_TARGETS)


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.accepted_range(check_tables(_build(spark, folder)), Q.RANGE_TARGETS)


def behavior_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.behavior_totals_match(b.user_behavior, b.org_behavior, b.clean_events)


def unweighted_event_names(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.events_without_weights(b.clean_events, b.weights)


def pqas_without_reasons(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.pqas_without_reasons(b.org_scores, b.signal_reasons)


def contact_per_pqa_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.one_contact_per_pqa(b.org_scores, A.product_users(b.user_scores, b.org_scores))


def orphan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.orphan_outcomes(b.outcomes, b.org_scores)


def pqa_share_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.pqa_share_above_half(_build(spark, folder).org_scores)


def points_add_up_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.points_add_up(b.org_scores, b.signal_reasons)


def reason_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.reason_rule(b.signal_reasons, b.config.max_reasons)


def crm_sync_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.crm_matches_scores(b.org_scores, A.crm_accounts(b.org_scores, b.signal_reasons, b.config))


def outcome_accounting_check(spark: SparkSession, folder: str) -> DataFrame:
    b = _build(spark, folder)
    return Q.outcome_accounting(b.org_scores, b.org_outcomes, b.outcomes, Q.orphan_outcomes(b.outcomes, b.org_scores))


def metric_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome metrics that the published mart gives against those computed from the tables now.

    The mart is published first if it never was.
    """
    b = _build(spark, folder)
    path = f"{published_root(spark, folder)}/marts/org_outcomes"
    if not is_published(spark, path):
        org_outcomes(spark, folder)
    served = read_published(spark, path, b.org_outcomes.schema, by_date=True)
    return Q.reconcile(M.outcome_metrics(served), M.outcome_metrics(b.org_outcomes), ["run_date", "quadrant"])


def quality_checks(b: ScoreBuild) -> dict:
    """Every data-quality check of one build with its count column and declared targets."""
    t = check_tables(b)
    product = A.product_users(b.user_scores, b.org_scores)
    crm = A.crm_accounts(b.org_scores, b.signal_reasons, b.config)
    return {
        "not_null_check": (Q.not_null(t, Q.NOT_NULL_TARGETS), "null_rows", Q.NOT_NULL_TARGETS),
        "duplicate_key_check": (Q.duplicate_keys(t, Q.DUPLICATE_TARGETS), "occurrences", Q.DUPLICATE_TARGETS),
        "key_combination_check": (Q.key_combinations(t, Q.KEY_COMBINATION_TARGETS), "occurrences",
                                  tuple(Q.KEY_COMBINATION_TARGETS)),
        "accepted_values_check": (Q.accepted_values(t, Q.ACCEPTED_VALUE_TARGETS), "rows",
                                  tuple(Q.ACCEPTED_VALUE_TARGETS)),
        "orphan_reference_check": (Q.relationships(t, Q.RELATIONSHIP_TARGETS), "rows",
                                   tuple(x[0] for x in Q.RELATIONSHIP_TARGETS)),
        "range_check": (Q.accepted_range(t, Q.RANGE_TARGETS), "out_of_range", tuple(x[0] for x in Q.RANGE_TARGETS)),
        "behavior_totals_check": (Q.behavior_totals_match(b.user_behavior, b.org_behavior, b.clean_events), None, ()),
        "unweighted_event_names": (Q.events_without_weights(b.clean_events, b.weights), None, ()),
        "pqas_without_reasons": (Q.pqas_without_reasons(b.org_scores, b.signal_reasons), None, ()),
        "contact_per_pqa_check": (Q.one_contact_per_pqa(b.org_scores, product), None, ()),
        "orphan_outcomes": (Q.orphan_outcomes(b.outcomes, b.org_scores), None, ()),
        "pqa_share_check": (Q.pqa_share_above_half(b.org_scores), None, ()),
        "points_add_up_check": (Q.points_add_up(b.org_scores, b.signal_reasons), None, ()),
        "reason_rule_check": (Q.reason_rule(b.signal_reasons, b.config.max_reasons), None, ()),
        "crm_sync_check": (Q.crm_matches_scores(b.org_scores, crm), None, ()),
    }


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check with its failures and status, published beside the marts."""
    report = Q.quality_report(quality_checks(_build(spark, folder)))
    return publish(report, f"{published_root(spark, folder)}/quality_report")


# ---- run-log grading

_RUN_LOGS: dict = {}


class RunLogs:
    """Parsed session logs and run records of one folder, with their runs, steps and answers.

    Shared by the grading jobs of one build: the parsed lines and the derived tables
    are written once and read by every grading job.
    """

    def __init__(self, build: ScoreBuild):
        self.build = build
        self.config = build.config
        t = build.tables
        self.parsed = materialize(G.parse_lines(t.transcript_lines), "session-lines")
        self.prompts = G.prompts(self.parsed)
        self.lines = materialize(G.run_lines(self.parsed, self.prompts), "run-lines")
        self.runs = materialize(G.assistant_runs(G.all_runs(self.lines, self.config)), "runs")
        self.records = materialize(G.run_records(t.run_records), "run-records")
        self._steps = self._answers = self._usage = self._graded = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RunLogs":
        build = _build(spark, folder)
        logs = _RUN_LOGS.get(id(build))
        if logs is None or logs.build is not build:
            logs = cls(build)
            _RUN_LOGS[id(build)] = logs
        return logs

    def steps(self) -> DataFrame:
        if self._steps is None:
            self._steps = materialize(G.tool_steps(self.lines, self.runs), "tool-steps")
        return self._steps

    def answers(self) -> DataFrame:
        if self._answers is None:
            self._answers = materialize(G.final_answers(self.lines, self.runs), "final-answers")
        return self._answers

    def usage(self) -> DataFrame:
        if self._usage is None:
            self._usage = materialize(G.run_token_usage(self.lines, self.runs), "token-usage")
        return self._usage

    def graded(self) -> DataFrame:
        if self._graded is None:
            self._graded = materialize(G.graded_runs(self.runs, self.answers(), self.steps(), self.usage(),
                                                     self.records, self.config), "graded-runs")
        return self._graded


def transcript_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return G.transcript_records(RunLogs.open(spark, folder).parsed)


def run_record_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return G.run_record_ingest(_build(spark, folder).tables.run_records)


def user_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return RunLogs.open(spark, folder).prompts.drop("ts")


def assistant_runs(spark: SparkSession, folder: str) -> DataFrame:
    return RunLogs.open(spark, folder).runs


def tool_steps(spark: SparkSession, folder: str) -> DataFrame:
    return RunLogs.open(spark, folder).steps()


def final_answers(spark: SparkSession, folder: str) -> DataFrame:
    return RunLogs.open(spark, folder).answers()


def run_token_usage(spark: SparkSession, folder: str) -> DataFrame:
    return RunLogs.open(spark, folder).usage()


def answer_claims(spark: SparkSession, folder: str) -> DataFrame:
    return G.answer_claims(RunLogs.open(spark, folder).answers())


def evidence_pool(spark: SparkSession, folder: str) -> DataFrame:
    return G.evidence_pool(RunLogs.open(spark, folder).steps())


def evidence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    logs = RunLogs.open(spark, folder)
    return G.evidence_coverage(logs.runs, G.answer_claims(logs.answers()), G.evidence_pool(logs.steps()))


def brief_openers(spark: SparkSession, folder: str) -> DataFrame:
    logs = RunLogs.open(spark, folder)
    return G.brief_openers(logs.answers(), logs.records)


def draft_lint(spark: SparkSession, folder: str) -> DataFrame:
    return G.draft_lint(_build(spark, folder).tables.brief_drafts)


def graded_runs(spark: SparkSession, folder: str) -> DataFrame:
    return RunLogs.open(spark, folder).graded()


def grading_summary(spark: SparkSession, folder: str) -> DataFrame:
    return G.grading_summary(RunLogs.open(spark, folder).graded())


# ---- sources, sinks and end-to-end plans

def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Text copies of the seven raw tables, written under the shared folder; rows loaded per table."""
    return ingest.raw_ingest(spark, folder, published_root(spark, folder))


def outcome_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome log loaded as text after its header and row-count checks."""
    return ingest.load_outcome_log(spark, f"{folder.rstrip('/')}/pqa_outcomes.parquet",
                                   published_root(spark, folder))


def rulebook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The validated, typed rulebook, published."""
    return _publish(spark, folder, "signal_weights", ingest.validate_rulebook(_build(spark, folder).tables.signal_weights))


def mart_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five marts partitioned by run date and count them back."""
    return refresh.mart_export(_build(spark, folder), f"{published_root(spark, folder)}/marts")


def append_outcomes(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """A verdict per outcome request; accepted ones join the log that the next refresh scores with, each once."""
    b = _build(spark, folder)
    verdicts = materialize(outcome_log.review_requests(requests, b.org_scores, b.config), "outcome-verdicts")
    outcome_log.append_verdicts(verdicts, published_root(spark, folder))
    return verdicts.select("request_id", "organization_id", "accepted", "reason", "run_date", "note_clean")


def run_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """The flat run table, also published as headed CSV files."""
    return publish_csv(G.run_table(RunLogs.open(spark, folder).graded()), f"{published_root(spark, folder)}/run_table")


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end weekly refresh; returns the organization scores it published (or held back)."""
    scores, _, _ = refresh.weekly_refresh(spark, folder, published_root(spark, folder))
    return scores


def score_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the default run dates; per-date counts read from the written marts.

    A rerun over the same stored tables and settings resumes; changed ones start anew.
    """
    root = f"{published_root(spark, folder)}/backfill/{_build(spark, folder).snapshot}"
    return refresh.score_backfill(spark, folder, root, list(DEFAULT_CONFIG.run_dates))


def guarded_brief(spark: SparkSession, folder: str) -> DataFrame:
    """Drafted brief lines checked against evidence and wording rules, failures swapped for the template."""
    b = _build(spark, folder)
    calls = R.call_list(b.org_scores, b.signal_reasons)
    rows = R.brief_rows(calls, b.org_outcomes)
    return brief.guard_brief(b.tables.brief_drafts, rows, calls, b.config)


def brief_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """The full template brief of each run date, also written as one JSON run record per date for grading.

    A rerun replaces the records of its run dates. Read them back with ``published_run_records``.
    """
    b = _build(spark, folder)
    calls = materialize(R.call_list(b.org_scores, b.signal_reasons), "call-list")
    briefs = materialize(brief.brief_texts(b.org_scores, b.org_outcomes, calls, R.brief_rows(calls, b.org_outcomes)), "briefs")
    publish(brief.run_record(briefs), f"{published_root(spark, folder)}/run_records", by_date=True, form="text")
    return briefs


def published_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """The run records that ``brief_run_records`` wrote, parsed: a typed row per run date."""
    written = read_published(spark, f"{published_root(spark, folder)}/run_records", "run_date date, body string", True, "text")
    return G.run_record_ingest(written.select(F.concat(F.lit("brief-"), F.col("run_date").cast("string"), F.lit(".json")).alias("file_name"), "body"))


def brief_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence of the written briefs with the numbers and dates that its writer's facts do not hold."""
    return brief.check_facts(_build(spark, folder).tables.written_briefs, DEFAULT_CONFIG)


def weekly_brief(spark: SparkSession, folder: str) -> DataFrame:
    """The brief of the latest list with checked lines and movement since the previous list."""
    b = _build(spark, folder)
    calls = materialize(R.call_list(b.org_scores, b.signal_reasons), "call-list")
    rows = R.brief_rows(calls, b.org_outcomes)
    guarded = brief.guard_brief(b.tables.brief_drafts, rows, calls, b.config)
    return brief.weekly_brief(calls, R.list_movement(b.org_scores, b.org_outcomes), guarded, rows)


def clean_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The clean event log maintained from the event deliveries read as a stream.

    A rerun over the same stored tables resumes the stream; changed ones start it anew.
    """
    b = _build(spark, folder)
    return stream_clean.run_clean_events_stream(spark, f"{folder.rstrip('/')}/product_events.parquet*", b.users,
                                                f"{published_root(spark, folder)}/clean_events_stream/{b.snapshot}", b.config)


def latest_outcomes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The latest real outcome per organization and run date, maintained from the log read as a stream.

    A rerun over the same stored tables resumes the stream; changed ones start it anew.
    """
    root = f"{published_root(spark, folder)}/latest_outcomes/{_build(spark, folder).snapshot}"
    return stream_outcomes.run_latest_outcomes_stream(spark, f"{folder.rstrip('/')}/pqa_outcomes.parquet*",
                                                      root)
