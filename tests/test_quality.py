"""Every data-quality check with rows that it must report beside rows that it must not. All rows are made up for the tests."""

import datetime as dt

import pytest

from signalyard.operators import quality as Q

D1, D2 = dt.date(2026, 8, 10), dt.date(2026, 8, 17)
SCORES = "organization_id string, run_date date, is_pqa boolean, usage_score double, buying_score double, intent_score double"


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([("a", D2, True, 3.0, 2.0, 5.0), ("b", D2, True, 1.0, 0.0, 1.0), ("c", D2, False, 0.0, 0.0, 0.0), ("a", D1, False, 1.0, 1.0, 2.0)], SCORES)


@pytest.fixture(scope="module")
def reasons(spark):
    rows = [("a", D2, "s1", "usage", 3.0, 1.0, True), ("a", D2, "s2", "buying", 2.0, 0.5, True), ("b", D2, "s1", "usage", 1.5, 0.9, False),
            ("c", D2, "s1", "usage", 0.0, 0.0, False), *[("a", D1, f"s{i}", "usage" if i else "buying", 0.25 if i else 1.0, 0.7, True) for i in range(5)]]
    return spark.createDataFrame(rows, "organization_id string, run_date date, signal string, family string, points double, pct_rank double, is_reason boolean")


def test_values_of_columns(spark):
    t = {"t": spark.createDataFrame([(1, "a", -1), (1, "b", 5), (None, None, None), (None, "b", 5), (2, "x", 0)], "id int, kind string, size int"),
         "p": spark.createDataFrame([("a",), ("b",), (None,)], "kind string")}
    assert found(Q.not_null(t, ["t.id", "t.kind", "p.kind"])) == [("p.kind", 1), ("t.id", 2), ("t.kind", 1)]
    assert found(Q.duplicate_keys(t, ["t.id", "t.kind", "p.kind"])) == [("t.id", "1", 2), ("t.kind", "b", 2)]
    assert found(Q.key_combinations(t, {"t": ("kind", "size"), "p": ("kind",)})) == [("t", "b|5", 2)]
    assert found(Q.accepted_values(t, {"t.kind": ("a", "b"), "p.kind": ("a", "b")})) == [("t.kind", "x", 1)]
    assert found(Q.relationships(t, [("t -> p", "t.kind", "p.kind", None), ("small", "t.kind", "p.kind", lambda df: df.where("size > 0"))])) == [("t -> p", "x", 1)]
    assert found(Q.accepted_range(t, [("t.size", lambda c: c >= 0), ("t.id", lambda c: c > 0)])) == [("t.id", 0), ("t.size", 1)]


def test_totals_and_weights(spark):
    clean = spark.createDataFrame([("run",), ("run",), ("view",)], "event_name string")
    right, wrong = (spark.createDataFrame([(2,), (n,)], "total_events long") for n in (1, 3))
    assert found(Q.behavior_totals_match(right, right, clean)) == []
    assert found(Q.behavior_totals_match(right, wrong, clean)) == [("org_behavior", 5, 3)]
    assert found(Q.events_without_weights(clean, spark.createDataFrame([("view",)], "behavior string"))) == [("run", 2)]


def test_scores_and_reasons(spark, scores, reasons):
    assert found(Q.pqas_without_reasons(scores, reasons)) == [("b", D2, 1.0)]
    assert found(Q.points_add_up(scores, reasons)) == [("b", D2, 1.0, 1.5, 0.0, 0.0)]
    assert found(Q.points_add_up(scores, reasons.where("organization_id != 'c'")))[1][:2] == ("c", D2)
    assert found(Q.reason_rule(reasons)) == [("a", D1, 5, 0.7), ("a", D2, 2, 0.5)]
    assert found(Q.pqa_share_above_half(scores)) == [(D2, 3, 2)]


def test_synced_tables(spark, scores):
    users = spark.createDataFrame([("a", True), ("a", True), ("a", False), ("c", True)], "organization_id string, is_pqa_contact boolean")
    assert found(Q.one_contact_per_pqa(scores, users)) == [("a", 2), ("b", 0)]
    crm = spark.createDataFrame([("a", True, None, "r"), ("c", True, "u", "r"), ("b", False, "u", "r")], "organization_id string, is_pqa boolean, contact_user_id string, reason_1 string")
    assert found(Q.crm_matches_scores(scores, crm)) == [("a", "no contact"), ("b", "missing from sync"), ("c", "not a PQA in the scores")]


def test_outcomes_are_accounted_for(spark, scores):
    log = spark.createDataFrame([("1", "a", D2, "x", False), ("2", "z", D2, "x", False), ("3", "a", D1, "x", True)],
                                "outcome_id string, organization_id string, run_date date, outcome string, is_test boolean")
    orphans = Q.orphan_outcomes(log, scores)
    assert found(orphans) == [("2", "z", D2, "x")]
    counted = lambda n: scores.selectExpr(f"if(organization_id = 'a' and run_date = '2026-08-17', {n}, 0) AS n_times_logged")
    assert found(Q.outcome_accounting(scores, counted(1), log, orphans)) == [(4, 4, 1, 2, 1, True)]
    assert found(Q.outcome_accounting(scores, counted(2), log, orphans))[0][-1] is False


def test_reconciliation_reports_changed_values(spark):
    want = [("a", 1.0, 5), (None, None, 6), ("b", 2.0, 7)]
    got = [("a", 1.0 + 1e-9, 5), (None, 3.0, 6), ("c", 2.0, 7)]
    frame = lambda rows: spark.createDataFrame(rows, "k string, rate double, n long")
    assert found(Q.reconcile(frame(want), frame(want), ["k"])) == []
    assert found(Q.reconcile(frame(got), frame(want), ["k"])) == [
        ("", "rate", "value differs", "3.0", None), ("b", "n", "missing in served", None, "7"), ("b", "rate", "missing in served", None, "2.0"),
        ("c", "n", "extra in served", "7", None), ("c", "rate", "extra in served", "2.0", None)]


def test_report_states(spark):
    counts = spark.createDataFrame([("users.user_id", 2), ("pipelines.pipeline_id", 1)], "target string, occurrences long")
    report = Q.quality_report({"duplicate_key_check": (counts, "occurrences", ("users.user_id", "pipelines.pipeline_id", "jobs.job_id")),
                               "orphan_outcomes": (counts, None, ()), "reason_rule_check": (counts.limit(0), None, ())})
    assert found(report) == [
        ("duplicate_key_check", "jobs.job_id", "error", 0, "pass"), ("duplicate_key_check", "pipelines.pipeline_id", "warn", 1, "warn"),
        ("duplicate_key_check", "users.user_id", "error", 2, "error"), ("orphan_outcomes", "orphan_outcomes", "warn", 2, "warn"),
        ("reason_rule_check", "reason_rule_check", "error", 0, "pass")]
