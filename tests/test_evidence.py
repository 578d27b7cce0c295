"""Evidence from call outcomes against direct computations. All accounts and calls here are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from signalyard.config import DEFAULT_CONFIG
from signalyard.operators import evidence as E
from signalyard.plans.build import ScoreBuild

from frames import DEFAULT_RULES, event, ts, write_tables

D1, D2, D3 = dt.date(2026, 8, 10), dt.date(2026, 8, 17), dt.date(2026, 8, 24)
OUTCOMES = "organization_id string, run_date date, was_called boolean, meeting_booked boolean"


def least_loss(x, y, penalty):
    """The coefficients of a penalised logistic regression by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        slope = x.T @ (p - y) / len(y) + 2 * penalty * b
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + 2 * penalty * np.eye(len(b)), slope)
    return b


@pytest.mark.parametrize("accounts", [1, 3, 80])
def test_odds_minimise_the_penalised_loss(spark, accounts):
    rng = random.Random(accounts)
    ranks = [[rng.random(), rng.random() ** 2, 0.0] for _ in range(accounts)]
    met = [rng.random() < 0.2 + 0.6 * r[0] for r in ranks]
    outcomes = [(f"o{i}", D1 if i % 2 else D2, True, m) for i, m in enumerate(met)] + [("late", D2, False, False), ("old", dt.date(2026, 7, 1), True, True)]
    reasons = [(o[0], o[1], s, r) for o, row in zip(outcomes, ranks + [[1.0] * 3] * 2) for s, r in zip("abc", row)]
    found = E.meeting_odds(spark.createDataFrame(outcomes, OUTCOMES),
                           spark.createDataFrame(reasons, "organization_id string, run_date date, signal string, pct_rank double")).collect()
    want = np.exp(least_loss(np.column_stack([np.ones(accounts), ranks]), np.array(met, float), 0.005))
    assert {(r["signal"], r["called"], r["meetings"]) for r in found} == {(s, accounts, sum(met)) for s in "abc"}
    assert {r["signal"]: r["odds_ratio"] for r in found} == pytest.approx(dict(zip("abc", want[1:])), rel=1e-3)


def test_no_called_accounts(spark):
    outcomes = spark.createDataFrame([("o1", D1, False, False)], OUTCOMES)
    reasons = spark.createDataFrame([("o1", D1, "a", 0.5)], "organization_id string, run_date date, signal string, pct_rank double")
    assert E.meeting_odds(outcomes, reasons).count() == 0
    scores = spark.createDataFrame([("o1", D1, 1.0, 1.0, 2.0)], "organization_id string, run_date date, usage_score double, buying_score double, intent_score double")
    assert {tuple(r) for r in E.score_validation(outcomes, scores).collect()} == {(s, 0, 0, None, False) for s in E.SCORES}


def test_concordance_counts_all_pairs(spark):
    rng = random.Random(5)
    rows = [(f"o{i}", rng.choice([D1, D2]), float(rng.randrange(4)), rng.random(), float(rng.randrange(9)), rng.random() < 0.4) for i in range(60)]
    scores = spark.createDataFrame([r[:5] for r in rows], "organization_id string, run_date date, usage_score double, buying_score double, intent_score double")
    outcomes = spark.createDataFrame([(r[0], r[1], True, r[5]) for r in rows], OUTCOMES)
    found = {r["score"]: r for r in E.score_validation(outcomes, scores).collect()}
    for k, score in enumerate(E.SCORES, 2):
        pairs = [(a[k] > b[k]) + (a[k] == b[k]) / 2 for a in rows for b in rows if a[5] and not b[5]]
        assert found[score]["concordance"] == pytest.approx(sum(pairs) / len(pairs))
        assert (found[score]["called"], found[score]["meetings"], found[score]["enough_evidence"]) == (60, sum(r[5] for r in rows), True)


def test_follow_up_takes_calls_from_the_task_date_on(spark):
    tasks = [("a|1", "a", D1), ("a|2", "a", D2), ("a|3", "a", D3), ("b|1", "b", D1), ("c|1", "c", D1), ("d|1", "d", D1)]
    at = lambda day, hour=9: dt.datetime(2026, 8, day, hour)
    calls = [("1", "a", D1, at(12), "no_reply", False), ("2", "a", D2, at(25), "not_now", False), ("3", "a", D2, at(25), "other", False),
             ("4", "b", D1, at(11), "not_now", True), ("5", "c", D2, at(17, 23), "not_now", False), ("6", "d", D2, at(18, 0), "not_now", False),
             ("7", None, D2, at(18), "not_now", False), ("8", "b", None, at(18), "not_now", False)]
    found = E.task_follow_up(
        spark.createDataFrame([(*t, t[2] + dt.timedelta(7)) for t in tasks], "task_key string, organization_id string, run_date date, due_date date"),
        spark.createDataFrame(calls, "outcome_id string, organization_id string, run_date date, logged_at_utc timestamp_ntz, outcome string, is_test boolean"))
    assert {r["task_key"]: (r["first_called_at"], r["outcome"], r["status"]) for r in found.collect()} == {
        "a|1": (at(12), "other", "on_time"), "a|2": (at(25), "other", "late"), "a|3": (None, None, "not_called"),
        "b|1": (None, None, "not_called"), "c|1": (at(17, 23), "not_now", "on_time"), "d|1": (at(18, 0), "not_now", "late")}


def test_previews_equal_a_full_scoring_run(spark, tmp_path):
    rng = random.Random(11)
    names = [r[0] for r in DEFAULT_RULES if r[1] == "event"]
    created = ts("2025-01-01")
    orgs = [(f"org_{i}", "", "US", "free", created, i != 3) for i in range(14)]
    users = [(f"u{i}", f"org_{i % 14}" if i % 9 else None, "US", "laptop", "docs", created) for i in range(50)]
    events = [event(f"e{i}", u[0], u[1], rng.choice(names), ts("2026-08-20", f"10:{i % 60:02d}:00")) for i, u in enumerate(rng.choices(users, k=300))]
    pipes = [(f"p{i}", "prj", f"org_{rng.randrange(9)}", ts("2026-08-20"), ts("2026-08-20"), "success", "main", "push") for i in range(40)]
    date = dt.date(2026, 8, 31)
    tables = {"organizations": orgs, "users": users, "product_events": events, "pipelines": pipes}

    def scores(rules, name):
        folder = write_tables(spark, tmp_path / name, tables | {"signal_weights": rules})
        return ScoreBuild.open(spark, folder, DEFAULT_CONFIG.with_run_dates([date]))

    live = scores(DEFAULT_RULES, "live")
    raised = {"use_parallelism": 60, "start_trial": 0, "pipelines_run": 9, "signup": 5, "run_test": 30}
    found = {r["signal"]: r.asDict() for r in E.preview_weight_changes(
        spark.createDataFrame(list(raised.items()), "signal string, new_weight int"), live.weights, live.users, live.org_scores, live.scored_events, date).collect()}
    before = {r["organization_id"]: r for r in live.org_scores.collect()}
    assert len(found) == len(raised) and sum(r["box_changes"] for r in found.values()) > 0 and sum(r["contact_changes"] for r in found.values()) > 0
    for signal, weight in raised.items():
        rules = [(*r[:3], weight, *r[4:]) if r[0] == signal else r for r in DEFAULT_RULES]
        after = {r["organization_id"]: r for r in scores(rules, signal).org_scores.collect()}
        differ = lambda column: sum(before[o][column] != after[o][column] for o in before)
        assert found[signal] == {
            "signal": signal, "old_weight": next(r[3] for r in DEFAULT_RULES if r[0] == signal), "new_weight": weight,
            "pqas_before": sum(r["is_pqa"] for r in before.values()), "pqas_after": sum(r["is_pqa"] for r in after.values()),
            "entered": sum(after[o]["is_pqa"] and not before[o]["is_pqa"] for o in before),
            "left_list": sum(before[o]["is_pqa"] and not after[o]["is_pqa"] for o in before),
            "box_changes": differ("quadrant"), "contact_changes": differ("contact_user_id")}
