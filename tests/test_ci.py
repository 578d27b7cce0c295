"""CI run times against expected values."""

import datetime as dt
import random
import statistics

from signalyard.operators.ci import ci_run_times, exact_medians

from frames import ts

AUGUST = dt.date(2026, 8, 1)


def test_run_times_per_organization_and_month(spark):
    pipelines = [("p1", "a", ts("2026-08-01", "00:00:00"), "failed"), ("p2", "a", ts("2026-08-31"), "success"), ("p3", "a", ts("2026-08-05"), "Success"),
                 ("p4", "a", ts("2026-07-31", "23:59:59"), "canceled"), ("p5", None, ts("2026-08-02"), "success")]
    workflows = [("w1", "p1"), ("w2", "p1"), ("w3", "p2"), ("w3", "p2"), ("w4", "p9"), ("w5", "p5"), ("w6", "p3")]
    at = lambda minute: ts("2026-08-03", f"10:{minute:02d}:00")
    jobs = [("w1", at(0), at(1), 60), ("w2", at(5), at(10), 300), ("w3", at(0), at(4), 240), ("w4", at(0), at(50), 9), ("w8", at(0), at(50), 9),
            ("w5", at(3), at(3), 0), ("w6", at(5), at(4), -60), ("w6", at(5), None, None)]
    found = ci_run_times(
        spark.createDataFrame(pipelines, "pipeline_id string, organization_id string, created_at timestamp, status string"),
        spark.createDataFrame(workflows, "workflow_id string, pipeline_id string"),
        spark.createDataFrame(jobs, "workflow_id string, started_at timestamp, stopped_at timestamp, duration_seconds int"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", AUGUST, 3, 0.5, 2, 420.0, 600), ("a", dt.date(2026, 7, 1), 1, None, 0, None, 0), (None, AUGUST, 1, 0.0, 1, 0.0, 0)}


def test_medians_are_exact(spark):
    rng = random.Random(7)
    groups = {g: [float(rng.randrange(20)) for _ in range(n)] for g, n in (("one", 1), ("even", 200), ("odd", 333), (None, 2))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    assert dict(exact_medians(rows, ["g"], "v").collect()) == {g: statistics.median(v) for g, v in groups.items()}
