"""Published tables: versions, replaced run dates, stopped writes, upserts and resumed backfills."""

import datetime as dt
import os

import pytest

from frames import ts, write_tables
from signalyard.config import DEFAULT_CONFIG
from signalyard.plans import jobs, refresh
from signalyard.plans.build import ScoreBuild
from signalyard.session import published_root
from signalyard.sources import marts, outcome_log

D1, D2 = dt.date(2026, 8, 10), dt.date(2026, 8, 17)
SCHEMA = "id string, run_date date"


def rows(df):
    return sorted(tuple(r) for r in df.select("id", "run_date").collect())


def test_only_published_dates_are_replaced(spark, tmp_path):
    path = str(tmp_path / "t")
    marts.publish(spark.createDataFrame([("a", D1), ("b", D2)], SCHEMA), path, by_date=True)
    held = marts.read_published(spark, path, by_date=True)
    marts.publish(spark.createDataFrame([("c", D2)], SCHEMA), path, by_date=True)
    assert rows(marts.read_published(spark, path, by_date=True)) == [("a", D1), ("c", D2)]
    assert rows(held) == [("a", D1), ("b", D2)]


def test_a_stopped_write_is_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    marts.publish(spark.createDataFrame([("a", D1)], SCHEMA), path)
    marts.publish(spark.createDataFrame([("b", D1)], SCHEMA), path)
    os.rename(tmp_path / "t/version=2/_SUCCESS", tmp_path / "t/version=2/_unfinished")
    assert rows(marts.read_published(spark, path)) == [("a", D1)]
    marts.publish(spark.createDataFrame([("c", D1)], SCHEMA), path)
    assert rows(marts.read_published(spark, path)) == [("c", D1)]


def test_nothing_published_and_empty_tables(spark, tmp_path):
    with pytest.raises(marts.PublishError):
        marts.read_published(spark, str(tmp_path / "none"))
    empty = spark.createDataFrame([], SCHEMA)
    for by_date in (False, True):
        path = str(tmp_path / f"empty{by_date}")
        assert rows(marts.publish(empty, path, by_date)) == []
        assert rows(marts.read_published(spark, path, empty.schema, by_date)) == []


def test_marts_report_what_was_written(spark, tmp_path):
    table = spark.createDataFrame([("a", D1), ("b", D2), ("c", D2)], SCHEMA)
    report = marts.publish_marts(spark, {"dated": (table, True), "whole": (table, False)}, str(tmp_path))
    assert {tuple(r) for r in report.collect()} == {("dated", D1, 1), ("dated", D2, 2), ("whole", None, 3)}


def test_rerun_makes_no_second_task_and_backfill_resumes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first, second = (jobs.new_account_tasks(spark, folder).count() for _ in range(2))
    stored = marts.read_published(spark, f"{published_root(spark, folder)}/marts/new_account_tasks")
    assert first == second and stored.count() == stored.select("task_key").distinct().count() >= first
    counts = [sorted(map(tuple, jobs.score_backfill(spark, folder).collect())) for _ in range(2)]
    assert counts[0] == counts[1] and sum(r[1] for r in counts[0]) == jobs.org_intent_scores(spark, folder).count()
    outcomes = [sorted(map(tuple, jobs.latest_outcomes_stream(spark, folder).collect())) for _ in range(2)]
    assert outcomes[0] == outcomes[1]


def test_appended_outcomes_count_once_and_reach_the_next_refresh(spark, tmp_path):
    requests = [("r1", " org_1 ", True, None, D1, "call  back", "not_now", "true"), ("r2", "org_2", True, None, D2, None, "no_reply", "false"),
                ("r3", "org_3", False, "not_scored", None, None, "no_reply", None)]
    verdicts = spark.createDataFrame(requests, "request_id string, organization_id string, accepted boolean, reason string, run_date date, "
                                               "note_clean string, outcome string, is_test string")
    assert outcome_log.appended_outcomes(spark, str(tmp_path)).count() == 0
    outcome_log.append_verdicts(verdicts.where("request_id = 'r1'"), str(tmp_path))  # as if stopped after the first request
    outcome_log.append_verdicts(verdicts, str(tmp_path))
    outcome_log.append_verdicts(verdicts, str(tmp_path))
    log = outcome_log.appended_outcomes(spark, str(tmp_path))
    assert sorted((r["organization_id"], r["run_date"], r["outcome"], r["is_test"]) for r in log.collect()) == [
        ("org_1", "2026-08-10", "not_now", "true"), ("org_2", "2026-08-17", "no_reply", "false")]
    assert spark.read.parquet(f"{tmp_path}/rejected_outcomes").count() == 1


def test_errors_hold_back_every_mart_and_appended_outcomes_are_scored(spark, tmp_path):
    orgs = [("org_000000001", "A", "US", "free", ts("2025-01-01"), True)]
    folder = write_tables(spark, tmp_path / "tables", {"organizations": orgs})
    build = ScoreBuild.open(spark, folder, DEFAULT_CONFIG.with_run_dates([D1]))
    request = spark.createDataFrame([("r1", "org_000000001", "meeting_booked", None, "false")],
                                    "request_id string, organization_id string, outcome string, note string, is_test string")
    outcome_log.append_verdicts(outcome_log.review_requests(request, build.org_scores), str(tmp_path))
    more = build.with_more_outcomes(outcome_log.appended_outcomes(spark, str(tmp_path)))
    assert (more.org_outcomes.first()["outcome"], build.org_outcomes.first()["outcome"]) == ("meeting_booked", "not_called")
    good, bad = (spark.createDataFrame([(s,)], "status string") for s in ("warn", "error"))
    root = str(tmp_path / "marts")
    assert {tuple(r) for r in refresh.mart_export(more, root, good).collect()} >= {("org_outcomes", D1, 1), ("clean_events", None, 0)}
    before = sorted(os.listdir(f"{root}/org_outcomes"))
    assert refresh.mart_export(build, root, bad).count() == 0 and sorted(os.listdir(f"{root}/org_outcomes")) == before
