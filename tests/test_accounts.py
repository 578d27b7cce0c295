"""Sources, contacts, setup steps, signals and committees against expected values. All accounts and events are made up for the tests."""

import datetime as dt

from signalyard.operators import accounts

D1, D2 = dt.date(2026, 8, 17), dt.date(2026, 8, 24)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_sources_and_contacts_count_on_the_latest_run_date(spark):
    scores = spark.createDataFrame([("a", D1, "not_now", "free", False, 99, None), ("a", D2, "pqa", "free", True, 5, "u1"), ("b", D2, "not_now", "free", False, 7, None),
                                    ("c", D2, "pqa", "free", True, 1, "u6")],
                                   "organization_id string, run_date date, quadrant string, plan_type string, is_pqa boolean, pipelines_run long, contact_user_id string")
    users = spark.createDataFrame([("u1", "a", "ads"), ("u2", "a", "ads"), ("u3", "a", None), ("u4", "b", "ads"), ("u5", "gone", "ads"), ("u6", "c", None)],
                                  "user_id string, organization_id string, source string")
    assert found(accounts.acquisition_quality(users, scores)) == {("ads", 3, 2, 1, 0.5, 12, 1), (None, 2, 2, 2, 1.0, 6, 1)}
    points = spark.createDataFrame([("a", D2, "u1", 5.0), ("a", D2, "u2", 5.0), ("a", D2, "u3", 1.0), ("a", D1, "u3", 0.0), ("b", D2, "u4", 2.0), ("c", D2, "u6", 1.0)],
                                   "organization_id string, run_date date, user_id string, user_intent_score double")
    assert found(accounts.contact_coverage(scores, points)) == {("pqa", "free", 2, 2, 1.0, 0.5), ("not_now", "free", 1, 0, 0.0, None)}


def test_setup_steps_count_in_the_first_thirty_days_only(spark):
    start, day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    orgs = spark.createDataFrame([("a", "Free", start), ("b", "free", start), ("c", None, None)], "organization_id string, plan_type string, created_at timestamp")
    events = spark.createDataFrame([("a", "signup", start), ("a", "signup", start + day), ("b", "signup", start + 30 * day), ("a", "create_project", start - day),
                                    ("b", "first_pipeline", start + 30 * day - dt.timedelta(seconds=1)), ("c", "signup", start), ("a", "run_test", start)],
                                   "organization_id string, event_name string, event_timestamp timestamp")
    assert found(accounts.funnel_by_plan(orgs, events)) == {
        ("free", "signup", 2, 1, 0.5), ("free", "connect_repository", 2, 0, 0.0), ("free", "create_project", 2, 0, 0.0), ("free", "first_pipeline", 2, 1, 0.5),
        *[(None, step, 1, 0, 0.0) for step in accounts.SETUP_STEPS]}


def test_signals_that_stay_reasons(spark):
    reasons = "organization_id string, run_date date, signal string, is_reason boolean"
    rows = [("a", D1, "docs", True), ("a", D2, "docs", True), ("b", D1, "docs", True), ("b", D2, "docs", False), ("b", D2, "trial", True), ("a", D1, "tests", False)]
    assert found(accounts.signal_stability(spark.createDataFrame(rows, reasons))) == {("docs", 2, 1, 0.5), ("trial", 0, 0, None), ("tests", 0, 0, None)}
    assert found(accounts.signal_stability(spark.createDataFrame(rows[:1], reasons))) == {("docs", 0, 0, None)}


def test_first_of_two_behaviours(spark):
    at = lambda hour: dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)
    clean = spark.createDataFrame([("u", "view_docs", at(3)), ("u", "signup", at(1)), ("u", "signup", at(5)), ("v", "signup", at(4)), ("v", "view_docs", at(2)),
                                   ("w", "signup", at(2)), ("w", "view_docs", at(2)), ("x", "signup", at(2)), (None, "signup", at(1)), (None, "view_docs", at(2))],
                                  "user_id string, event_name string, event_timestamp timestamp")
    order = accounts.behavior_order(clean)
    assert order.count() == 78
    assert found(order.where("users > 0")) == {("signup", "view_docs", 3, 1, 1, 1, 1 / 3)}
    assert found(order.where("behavior_a = 'run_test' AND behavior_b = 'start_trial'")) == {("run_test", "start_trial", 0, 0, 0, 0, None)}


def test_accounts_that_rest_on_one_buyer(spark):
    buying = {"a": 12.0, "b": 10.0, "c": 3.0, "d": 3.0, "e": 2.0, "f": 1.0, "g": 0.0}
    scores = spark.createDataFrame([(o, D1, p, p >= 10) for o, p in buying.items()], "organization_id string, run_date date, buying_score double, is_pqa boolean")
    rows = [("a", "u2", 5), ("a", "u1", 5), ("a", "u3", 2), ("b", "u4", 8), ("b", "u5", 2), ("c", "u6", 3)]
    scored = spark.createDataFrame([(o, D1, u, "buying", p, True) for o, u, p in rows] + [("a", D1, "u9", "usage", 50, True), ("a", D1, "u9", "buying", 50, False)],
                                   "organization_id string, run_date date, user_id string, family string, weight long, in_org_score boolean")
    # Without u1, account a keeps 7 points and beats 5 of 6 others; without u4, account b keeps 2 and beats 2 of 6.
    assert found(accounts.buying_committees(scores, scored)) == {("a", D1, 3, "u1", 5 / 12, True), ("b", D1, 2, "u4", 0.8, False)}


def test_event_fields_against_the_records_they_copy(spark):
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    person = "user_id string, organization_id string, country string, device_type string, source string"
    users = spark.createDataFrame([("u", "a", "SE", None, "ads", at(5))], f"{person}, created_at timestamp")
    orgs = spark.createDataFrame([("a", "Free")], "organization_id string, plan_type string")
    projects = spark.createDataFrame([("p", "a"), ("q", "b")], "project_id string, organization_id string")
    events = spark.createDataFrame([("u", "a", "SE", "web", None, "free", "p", at(5)), ("u", "a", "se", "web", "ads", "scale", "q", at(4)), ("x", None, "SE", None, "ads", "free", "p", None)],
                                   f"{person}, plan_type string, project_id string, event_timestamp timestamp")
    assert found(accounts.event_field_trust(events, users, orgs, projects)) == {
        ("organization_id", 3, 1, 0, 2, 0, 1.0), ("country", 3, 0, 1, 1, 1, 0.5), ("device_type", 3, 1, 2, 0, 0, None), ("source", 3, 1, 1, 1, 0, 1.0),
        ("plan_type", 3, 0, 1, 1, 1, 0.5), ("project_id", 3, 0, 1, 1, 1, 0.5), ("event_timestamp", 3, 1, 0, 1, 1, 0.5)}
