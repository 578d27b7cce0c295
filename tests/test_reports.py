"""Call lists, history, review and activation against expected values. All accounts and calls are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalyard.operators import activation as A
from signalyard.operators import reports as R

D1, D2, D3 = dt.date(2026, 7, 27), dt.date(2026, 8, 17), dt.date(2026, 8, 24)
SCORES = ("organization_id string, run_date date, quadrant string, is_pqa boolean, plan_type string, n_users long, pipelines_run long, usage_score double, "
          "buying_score double, intent_score double, usage_pct_rank double, buying_pct_rank double, contact_user_id string")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def scores(spark):
    row = lambda o, d, box, plan, points: (o, d, box, box == "pqa", plan, 10, 5, points - 1.0, 1.0, points, points / 10, 0.5, f"user_{o}")
    return spark.createDataFrame([
        row("a", D1, "pqa", "free", 8.0), row("b", D1, "not_now", "free", 1.0), row("a", D2, "pqa", "free", 7.0), row("b", D2, "pqa", "scale", 9.0),
        row("c", D2, "pqa", "free", 7.0), row("a", D3, "not_now", "free", 2.0), row("b", D3, "pqa", "scale", 9.0), row("d", D3, "heavy_user", "legacy", 5.0)], SCORES)


@pytest.fixture(scope="module")
def outcomes(scores):
    calls = {("a", D1): "meeting_booked", ("b", D2): "meeting_booked", ("c", D2): "no_reply", ("b", D3): "not_now", ("d", D3): "not_now"}
    key = F.concat("organization_id", F.lit("|"), F.col("run_date").cast("string"))
    outcome = F.create_map(*[F.lit(x) for (o, d), v in calls.items() for x in (f"{o}|{d}", v)])[key]
    return scores.select("organization_id", "run_date", "quadrant", "is_pqa", F.coalesce(outcome, F.lit("not_called")).alias("outcome"), outcome.isNotNull().alias("was_called"),
                         F.coalesce(outcome != "no_reply", F.lit(False)).alias("was_reached"), F.coalesce(outcome == "meeting_booked", F.lit(False)).alias("meeting_booked"))


@pytest.fixture(scope="module")
def reasons(spark):
    rows = [("b", D2, "start_trial", 2, 1, True), ("b", D2, "view_docs", 1, 2, True), ("b", D2, "run_test", None, 3, False), ("c", D2, "view_docs", 1, 1, True),
            ("b", D3, "view_docs", 1, 1, True), ("a", D3, "view_docs", None, 1, False)]
    return spark.createDataFrame(rows, "organization_id string, run_date date, signal string, reason_rank int, standout_rank int, is_reason boolean").selectExpr(
        "*", "concat(signal, ' text') AS reason_text", "CAST(standout_rank AS double) AS points", "0.8D AS pct_rank")


def test_dates_and_changes(scores):
    assert found(R.scored_run_dates(scores, keep=2).where("organization_id = 'a'")) == [("a", D2, 2), ("a", D3, 1)]
    changes = {(r["organization_id"], r["run_date"]): r for r in R.score_changes(scores).collect()}
    assert [changes["b", d][c] for d in (D1, D2, D3) for c in ("prev_run_date", "quadrant_changed", "became_pqa")] == [None, None, False, D1, True, True, D2, False, False]
    assert (changes["a", D3]["prev_usage_pct_rank"], changes["a", D3]["prev_quadrant"], changes["a", D1]["became_pqa"]) == (0.7, "pqa", True)
    assert found(A.previous_run_dates(scores)) == [(D1, None), (D2, D1), (D3, D2)]


def test_call_list_and_brief_lines(scores, outcomes, reasons):
    calls = R.call_list(scores, reasons)
    assert found(calls.where(F.col("run_date") == D2).select("position", "organization_id", "list_size", "reasons", "reason_signals")) == [
        (1, "b", 3, ["view_docs text", "start_trial text"], ["view_docs", "start_trial"]), (2, "a", 3, [], []), (3, "c", 3, ["view_docs text"], ["view_docs"])]
    lines = {r["organization_id"]: r for r in R.brief_rows(calls, outcomes).where(F.col("run_date") == D2).collect()}
    assert {o: (r["opener"], r["logged_outcome"]) for o, r in lines.items()} == {
        "b": (R.TRIAL_OPENER, "meeting_booked"), "a": (R.GOAL_OPENERS[0], None), "c": (R.GOAL_OPENERS[1], "no_reply")}
    assert (lines["a"]["why"], lines["b"]["why"]) == (R.NO_REASON_WHY, "view_docs text\nstart_trial text")
    assert lines["a"]["summary"] == "3 accounts to call from the 2026-08-17 list, best first."


def test_list_movement(scores, outcomes):
    assert found(R.list_movement(scores, outcomes).select("run_date", "organization_id", "movement", "prev_run_date", "prev_list_size", "prev_called_pqas", "prev_meetings")) == [
        (D2, "b", "entered", D1, 1, 1, 1), (D2, "c", "entered", D1, 1, 1, 1), (D3, "a", "left", D2, 3, 2, 1), (D3, "c", "left", D2, 3, 2, 1)]


def test_review(scores, outcomes, reasons):
    # the window is 30 days up to the latest list, so it holds all three dates; since and until narrow it
    assert found(R.review_totals(outcomes)) == [(dt.date(2026, 7, 25), D3, 8, 5, 5, 4, 4, 2, 0.4, False)]
    assert found(R.review_totals(outcomes, since=D2, until=D2)) == [(D2, D2, 3, 3, 2, 2, 1, 1, 0.5, False)]
    assert found(R.review_breakdown(outcomes, since=D2)) == [
        ("box", "heavy_user", 1, 0, 0.0), ("box", "pqa", 3, 1, 0.333), ("outcome", "meeting_booked", 1, 1, 1.0), ("outcome", "no_reply", 1, 0, 0.0),
        ("outcome", "not_now", 2, 0, 0.0), ("pqa", "not_pqa", 1, 0, 0.0), ("pqa", "pqa", 3, 1, 0.333)]
    assert found(R.signal_lift(outcomes, reasons)) == [("start_trial", 1, 1, 1.0, 4, 1, 0.25), ("view_docs", 3, 1, 0.333, 2, 1, 0.5)]


def test_weight_proposals(spark, outcomes, reasons):
    weights = spark.createDataFrame([("view_docs", 1), ("start_trial", 5)], "behavior string, weight int")
    why = "x" * 40
    proposals = spark.createDataFrame([("view_docs", 2.0, why), ("start_trial", 5.0, why), ("start_trial", 21.0, why), ("other", 1.0, why), ("view_docs", 3.0, "short")],
                                      "signal string, new_weight double, rationale string")
    totals, lift = R.review_totals(outcomes), R.signal_lift(outcomes, reasons)
    assert {r["verdict"] for r in R.weight_proposals(proposals, weights, totals, lift).collect()} == {"gate_closed"}
    judged = R.weight_proposals(proposals, weights, totals.withColumn("enough_evidence", F.lit(True)), lift)
    assert found(judged.select("signal", "new_weight", "verdict", "rate_with")) == [
        ("other", 1.0, "bad_signal", None), ("start_trial", 21.0, "out_of_range", 1.0), ("start_trial", 5.0, "unchanged", 1.0),
        ("view_docs", 2.0, "accepted", 0.333), ("view_docs", 3.0, "bad_rationale", 0.333)]


def test_opportunity(scores, outcomes):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in R.revenue_opportunity(scores, outcomes).collect()}
    assert len(rows) == 4 * 4 + 2  # four boxes, three plans each, the legacy plan as it occurs, and the total
    assert rows[None, None] == (3, 30, 15, None, None, None)
    assert rows["pqa", None] == rows["pqa", "scale"] == (1, 10, 5, "Sales", 1, 0)
    assert rows["heavy_user", "legacy"] == (1, 10, 5, "Product", None, None) and rows["tyre_kicker", "free"] == (0, 0, 0, "Product / onboarding", None, None)


def test_explanations(spark, scores, reasons):
    orgs = spark.createDataFrame([("b",), ("z",)], "organization_id string")
    users = spark.createDataFrame([(f"u{i}", "b", D3, 9 - i, i) for i in range(1, 6)], "user_id string, organization_id string, run_date date, user_intent_score long, rank_in_org int")
    b, z = R.account_explanations(orgs, scores, users, reasons).orderBy("organization_id").collect()
    assert (b["scored"], b["run_date"], b["intent_score"], [u["user_id"] for u in b["top_users"]], [s["signal"] for s in b["signals"]]) == (True, D3, 9.0, ["u1", "u2", "u3"], ["view_docs"])
    assert (z["scored"], z["run_date"], z["top_users"], z["signals"]) == (False, None, None, None)


def test_synced_users_cohorts_and_tasks(spark, scores, reasons):
    users = spark.createDataFrame([(u, o, D3) for u, o in (("user_b", "b"), ("x", "b"), ("user_a", "a"), ("y", "d"), ("z", None))] + [("user_c", "c", D2)],
                                  "user_id string, organization_id string, run_date date")
    synced = A.product_users(users, scores)
    assert found(synced.select("user_id", "revenue_box", "is_pqa_contact", "revenue_box_as_of")) == [
        ("user_a", "not_now", False, D3), ("user_b", "pqa", True, D3), ("x", "pqa", False, D3), ("y", "heavy_user", False, D3)]
    assert found(A.assign_cohorts(synced).select("user_id", "cohort")) == [("user_a", "not_now"), ("user_b", "pqa_contact"), ("x", "pqa_team"), ("y", "heavy_user_paid")]
    tasks = A.new_account_tasks(scores, reasons)
    assert found(tasks.select("task_key", "subject", "due_date")) == [
        ("a|2026-07-27", "PQA: call user_a", dt.date(2026, 8, 3)), ("b|2026-08-17", "PQA: call user_b", dt.date(2026, 8, 24)), ("c|2026-08-17", "PQA: call user_c", dt.date(2026, 8, 24))]
