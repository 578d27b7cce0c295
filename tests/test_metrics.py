"""Metrics and metric requests against expected values. All rows are made up for the tests."""

import datetime as dt

import pytest

from signalyard.operators import metrics as M

from frames import ts

D1, D2 = dt.date(2026, 8, 10), dt.date(2026, 8, 17)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def marts(spark):
    orgs = [("a", D1, "pqa", True, "free", 4, 8.0, 2.0, 10.0), ("b", D1, "not_now", False, "free", 2, 1.0, 0.0, 1.0), ("a", D2, "pqa", True, "free", 6, 9.0, 3.0, 12.0),
            ("b", D2, "heavy_user", False, "scale", 8, 5.0, 0.0, 5.0), ("c", D2, "not_now", False, "free", 0, 0.0, 0.0, 0.0)]
    users = [("u1", "a", D2, 7, True), ("u2", "a", D2, 1, False), ("u3", "b", D2, 4, True), ("u4", None, D2, 0, False), ("u1", "a", D1, 2, True)]
    reasons = [("a", D2, "s1", True, True), ("a", D2, "s2", True, True), ("b", D2, "s1", True, False), ("c", D2, "s1", False, False), ("a", D1, "s1", True, True)]
    outcomes = [("a", D2, "pqa", True, True, True, True), ("b", D2, "heavy_user", False, True, False, False), ("c", D2, "not_now", False, False, False, False)]
    events = [("u1", "a", "run", ts("2026-07-31", "23:59:59"), False), ("u1", "a", "run", ts("2026-08-01", "00:00:00"), False), ("u2", None, "run", ts("2026-08-02"), True)]
    return {
        "org_scores": spark.createDataFrame(orgs, "organization_id string, run_date date, quadrant string, is_pqa boolean, plan_type string, pipelines_run long, "
                                                  "usage_score double, buying_score double, intent_score double").selectExpr(
            "*", "'u1' AS contact_user_id", "1L AS n_users", "0D AS usage_pct_rank", "0D AS buying_pct_rank", "'v0' AS score_version"),
        "user_scores": spark.createDataFrame(users, "user_id string, organization_id string, run_date date, user_intent_score long, is_contact boolean"),
        "signal_reasons": spark.createDataFrame(reasons, "organization_id string, run_date date, signal string, is_reason boolean, is_pqa boolean"),
        "outcomes": spark.createDataFrame(outcomes, "organization_id string, run_date date, quadrant string, is_pqa boolean, was_called boolean, was_reached boolean, meeting_booked boolean"),
        "events": spark.createDataFrame(events, "user_id string, organization_id string, event_name string, event_timestamp timestamp, organization_was_filled boolean")}


def test_named_tables(marts):
    assert found(M.org_metrics(marts["org_scores"])) == [
        (D1, "free", 2, 1, 0.5, 6, 4.5, 1.0), (D2, "free", 2, 1, 0.5, 6, 4.5, 1.5), (D2, "scale", 1, 0, 0.0, 8, 5.0, 0.0)]
    assert found(M.user_metrics(marts["user_scores"])) == [(D1, 1, 1, 2.0), (D2, 4, 2, 3.0)]
    assert found(M.event_metrics(marts["events"])) == [("run", False, 2, 1, 1), ("run", True, 1, 1, 0)]
    assert found(M.reason_metrics(marts["signal_reasons"])) == [(D1, "s1", 1, 1, 1), (D2, "s1", 3, 2, 1), (D2, "s2", 1, 1, 1)]
    assert found(M.outcome_metrics(marts["outcomes"])) == [
        (D2, "heavy_user", 1, 0, 1, 0, 0, 0, 0.0), (D2, "not_now", 1, 0, 0, 0, 0, 0, None), (D2, "pqa", 1, 1, 1, 1, 1, 1, 1.0)]


def test_buckets_snapshots_and_joins(marts):
    assert [tuple(r) for r in M.metric_time_series(marts["events"]).collect()] == [(dt.date(2026, 7, 1), 1, 1, 1), (dt.date(2026, 8, 1), 2, 2, 1)]
    assert found(M.metric_time_series(marts["events"], "week"))[0][0] == dt.date(2026, 7, 27)
    assert found(M.approx_daily_active_users(marts["events"]))[0] == (dt.date(2026, 7, 31), 1, 1.0, 1.0)
    assert found(M.pinned_snapshot_metrics(marts["org_scores"])) == [("heavy_user", D2, 1, 0, 8, 5.0), ("not_now", D2, 1, 0, 0, 0.0), ("pqa", D2, 1, 1, 6, 12.0)]
    assert found(M.user_metrics_by_org(marts["user_scores"], marts["org_scores"])) == [
        (D1, "pqa", "free", 1, 1, 2.0), (D2, "heavy_user", "scale", 1, 1, 4.0), (D2, "pqa", "free", 2, 1, 4.0), (D2, None, None, 1, 0, 0.0)]
    assert found(M.org_metrics_by_signal(marts["org_scores"], marts["signal_reasons"])) == [(D1, "s1", 1, 1, 4, 10.0), (D2, "s1", 2, 1, 14, 8.5), (D2, "s2", 1, 1, 6, 12.0)]


def test_requests(marts):
    F = M.MetricFilter
    ask = lambda measures, dimensions=(), *filters, **more: [tuple(r) for r in M.metric_query(marts, measures, dimensions, filters, **more).collect()]
    assert ask(["org_scores.eligible_orgs"]) == [(3,)]  # the latest run date
    assert ask(["org_scores.eligible_orgs"], ["org_scores.run_date"], order=[("org_scores.run_date", False)], limit=1) == [(D2, 3)]
    # a filter on a measure that is not asked for
    assert sorted(ask(["org_scores.pqa_count"], ["org_scores.plan_type"], F("org_scores.total_pipelines_run", "gt", (6,)))) == [("scale", 0)]
    # organizations by any child view, each once in a group
    assert sorted(ask(["org_scores.eligible_orgs", "org_scores.total_pipelines_run"], ["signal_reasons.signal"], F("signal_reasons.is_reason", "equals", (True,)))) == [("s1", 2, 14), ("s2", 1, 6)]
    assert ask(["org_scores.eligible_orgs"], (), F("user_scores.user_intent_score", "gte", (1,))) == [(2,)]
    assert sorted(ask(["org_scores.eligible_orgs"], ["outcomes.was_called"])) == [(False, 1), (True, 2)]
    assert sorted(ask(["user_scores.user_count"], ["org_scores.quadrant"], F("org_scores.quadrant", "set"))) == [("heavy_user", 1), ("pqa", 2)]
    day = "events.event_timestamp"
    assert ask(["events.event_count"], (), F(day, "inDateRange", ("2026-08-01", "2026-08-02"))) == [(2,)]
    assert ask(["events.event_count"], (), F(day, "beforeDate", ("2026-08-01",))) == ask(["events.event_count"], (), F(day, "afterDate", ("2026-08-01",))) == [(1,)]
    for wrong in (["nope.x"], ["org_scores.nope"], ["org_scores.pqa_count", "events.event_count"], []):
        with pytest.raises(M.MetricRequestError):
            ask(wrong)
    with pytest.raises(M.MetricRequestError):
        ask(["org_scores.pqa_count"], ["signal_reasons.signal", "user_scores.user_id"])
