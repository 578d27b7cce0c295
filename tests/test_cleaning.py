"""Edge cases of staging and cleaning on hand-made rows (ids and names are made up for the test)."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalyard.config import DEFAULT_CONFIG
from signalyard.operators import cleaning as C
from signalyard.operators import quality as Q
from signalyard.plans import jobs
from signalyard.plans.build import ScoreBuild
from signalyard.schemas import TABLE_SCHEMAS

from frames import event, ts, write_tables


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("cleaning")
    created = ts("2025-01-01")
    users = [("u1", "org_1", "US", "laptop", "docs", created), ("u2", "org_1", "US", "laptop", "docs", created)]
    orgs = [("org_1", "One", "US", "free", created, True)]
    events = [
        event("e1", "u1", "org_1", "view_docs", ts("2026-08-01"), project=None),
        event("e1", "u1", "org_1", "view_docs", ts("2026-08-01"), project="prj_9"),
        event("e1", "u1", "org_1", "view_docs", ts("2026-08-01"), project=None),
        event("e2", "u1", None, "visit_pricing", ts("2026-08-02")),
        event("e3", "u1", "org_1", "Visit_Pricing", ts("2026-08-02")),
        event("e4", "u1", "org_1", "run_test", ts("2026-09-01", "00:00:00")),
        event("e5", "u2", "org_1", "start_trial", ts("2026-01-02")),
        event("e6", "u2", "org_1", "start_trial", ts("2026-08-20")),
        event("e7", "u2", "org_1", None, ts("2026-08-20")),
        event("e8", "u2", "org_1", "view_docs", ts("2026-06-02", "23:59:59")),
        event("e9", "u2", "org_1", "view_docs", ts("2026-06-03", "00:00:00")),
    ]
    pipes = [("p1", "prj_1", "org_1", ts("2026-08-01"), ts("2026-08-01"), "success", "main", "push"),
             ("p1", "prj_1", "org_1", ts("2026-08-02"), ts("2026-08-02"), "failed", "main", "push"),
             ("p2", None, "org_1", ts("2026-08-03"), None, "errored", "main", "push")]
    jobs = [("j1", "w1", "prj_1", "org_1", "lint", ts("2026-08-01", "10:00:00"), ts("2026-08-01", "10:00:30"),
             "success", -5)]
    write_tables(spark, folder, {"organizations": orgs, "users": users, "product_events": events,
                                 "pipelines": pipes, "jobs": jobs})
    return ScoreBuild.open(spark, str(folder), DEFAULT_CONFIG)


def test_duplicates_prefer_a_project(build):
    rows = build.staged_events.where("event_id = 'e1'").collect()
    assert len(rows) == 1 and rows[0]["project_id"] == "prj_9"


def test_flags_and_clean_events(build):
    flagged = {r["event_id"]: r for r in build.flagged_events.collect()}
    assert flagged["e2"]["organization_id"] == "org_1" and flagged["e2"]["organization_was_filled"]
    assert flagged["e3"]["is_valid_event_name"] is False
    assert flagged["e7"]["is_valid_event_name"] is None
    assert flagged["e4"]["is_within_data_period"] is False
    assert flagged["e6"]["user_event_occurrence"] == 2 and flagged["e6"]["is_repeat_of_one_time_event"]
    clean = {r["event_id"] for r in build.clean_events.collect()}
    assert clean == {"e1", "e2", "e5", "e8", "e9"}


def test_window_edges_and_trial_before_window(build):
    scored = {(r["event_id"], str(r["run_date"])) for r in build.scored_events.collect()}
    assert ("e9", "2026-08-31") in scored and ("e8", "2026-08-31") not in scored
    assert not any(e == "e5" for e, d in scored if d == "2026-08-31")


def test_pipelines_and_jobs(build):
    pipes = {r["pipeline_id"]: r for r in build.pipelines.collect()}
    assert pipes["p1"]["status"] == "success" and pipes["p2"]["status"] == "errored"
    job = build.jobs.first()
    assert job["duration_seconds"] == 30 and job["duration_seconds_recorded"] == -5


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _deliveries(spark):
    """Events with repeated and missing ids, users, names and times."""
    rng = random.Random(5)
    ids, users, names = [f"e{i}" for i in range(150)] + [None], ["u1", "u1", "u1", "u2", "", None], ["run_test", "signup", "", None]
    rows = [(rng.choice(ids), rng.choice(users), "org_1", rng.choice(names), rng.choice([None, *[ts(f"2026-08-{d:02d}") for d in range(1, 9)]]),
             rng.choice([None, "prj_1", "prj_2"]), None, None, None, None) for _ in range(300)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["product_events"])


def test_events_delivered_once_pass_unsorted(spark):
    raw = _deliveries(spark)
    want = sorted(map(str, C.stage_events(raw).collect()))
    assert sorted(map(str, C.stage_stored_events(raw).collect())) == want and len(want) < raw.count()


def test_many_repeated_ids_do_not_shuffle_the_other_events(spark, monkeypatch):
    raw, limit = _deliveries(spark), "spark.sql.autoBroadcastJoinThreshold"
    want, before = sorted(map(str, C.stage_events(raw).collect())), spark.conf.get(limit)
    monkeypatch.setattr(C, "REPEAT_WORDS", 1)  # so few bits that single events share them with repeated ones
    spark.conf.set(limit, "-1")  # as if the list of repeated ids were too long for Spark to send it to all tasks
    try:
        staged = C.stage_stored_events(raw)
        assert "SortMergeJoin" not in _plan(staged)
        assert sorted(map(str, staged.collect())) == want
    finally:
        spark.conf.set(limit, before)


def test_pipelines_delivered_once_are_not_compared(spark, build):
    rows = [(None if i % 9 == 0 else f"p{i % 40}", f"j{i % 3}", "o1", ts(f"2026-08-0{1 + i % 5}"), None, "success", "main", "push") for i in range(60)]
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS["pipelines"])
    want = sorted(map(str, C.stage_pipelines(raw).collect()))
    assert sorted(map(str, C.stage_stored_pipelines(raw).collect())) == want and len(want) < len(rows)
    assert _plan(build.pipelines).count("Scan parquet") > 1  # one reading passes rows on, one compares repeated pipelines


@pytest.mark.parametrize("crowded", [0, 20, C.CROWDED])
def test_occurrences_follow_time_and_id(spark, crowded):
    staged = C.stage_events(_deliveries(spark))
    order = Window.partitionBy("user_id", "event_name").orderBy("event_timestamp", "event_id")
    want = staged.withColumn("user_event_occurrence", F.row_number().over(order)).collect()
    assert sorted(map(str, C.number_events(staged, crowded).collect())) == sorted(map(str, want))


def test_numbering_shuffles_events_once(build):
    assert _plan(C.number_events(build.staged_events)).count("Exchange hashpartitioning") == 1


def test_run_dates_go_to_the_events(build):
    assert "BroadcastNestedLoopJoin BuildRight" in _plan(build.scored_events)


def test_checks_compute_only_the_tables_they_name(build):
    fresh = ScoreBuild(build.tables, DEFAULT_CONFIG)
    tables = jobs.check_tables(fresh)
    Q.duplicate_keys(tables, Q.DUPLICATE_TARGETS)
    assert "clean_events" in fresh.__dict__ and not {"org_scores", "user_scores", "signal_reasons"} & set(fresh.__dict__)
    Q.not_null(tables, Q.NOT_NULL_TARGETS)
    Q.key_combinations(tables, Q.KEY_COMBINATION_TARGETS)
    Q.accepted_values(tables, Q.ACCEPTED_VALUE_TARGETS)
    Q.relationships(tables, Q.RELATIONSHIP_TARGETS)
    Q.accepted_range(tables, Q.RANGE_TARGETS)
    assert {"user_scores", "org_scores"} <= set(fresh.__dict__)
