"""The streamed clean event log equals the batch one, whatever the batches and stops. All deliveries here are made up for the test."""

import random

from signalyard.operators import cleaning as C
from signalyard.schemas import TABLE_SCHEMAS
from signalyard.streaming.clean_events import follow_deliveries, run_clean_events_stream
from signalyard.streaming.outcomes import run_latest_outcomes_stream

from frames import event, ts


def test_copies_late_events_and_stops(spark, tmp_path):
    rng = random.Random(3)
    names = ["start_trial", "signup", "run_test", "Run_Test", None]
    rows = [event(f"e{i}", f"u{rng.randrange(12)}", rng.choice(["org_1", None]), rng.choice(names), ts(f"2026-08-{rng.randrange(1, 31):02d}")) for i in range(300)]
    for row in rng.choices(rows, k=150):  # later copies: without a project, of another user or name, or the same
        rows.append((row[0], rng.choice([row[1], "u1", None]), row[2], rng.choice([row[3], "start_trial"]), row[4], rng.choice([None, "prj_0", "prj_1"]), *row[6:]))
    users = spark.createDataFrame([(f"u{i}", f"org_{i % 3}", None, None, None, None) for i in range(12)], TABLE_SCHEMAS["users"])
    frame = lambda part: spark.createDataFrame(part, TABLE_SCHEMAS["product_events"])
    deliver = lambda k: frame(rows[k::4]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    root = str(tmp_path / "state")
    deliver(0)
    first = {tuple(r) for r in run_clean_events_stream(spark, f"{tmp_path}/in", users, root).collect()}
    assert first == {tuple(r) for r in C.clean_events(C.flag_events(C.stage_events(frame(rows[0::4])), users)).collect()}
    deliver(1)
    follow_deliveries(spark, f"{tmp_path}/in", root)  # as if stopped before the table was brought up to date
    deliver(2)
    deliver(3)
    again = run_clean_events_stream(spark, f"{tmp_path}/in", users, root).collect()
    want = C.clean_events(C.flag_events(C.stage_events(frame(rows)), users)).collect()
    assert sorted(map(str, again)) == sorted(map(str, want)) and len({r["event_id"] for r in again}) == len(again) > 50


def test_small_event_files_share_a_batch(spark, tmp_path):
    rows = [event(f"e{i}", "u1", "org_1", "run_test", ts("2026-08-01")) for i in range(9)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["product_events"]).repartition(3).write.parquet(str(tmp_path / "in"))
    follow_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert spark.read.schema(TABLE_SCHEMAS["product_events"]).parquet(str(tmp_path / "state/events")).count() == 9
    assert [f.name for f in (tmp_path / "state/_checkpoint/commits").iterdir() if f.name.isdigit()] == ["0"]


def test_deliveries_need_no_state_per_event(spark, tmp_path):
    rows = [event(f"e{i % 5}", "u1", "org_1", "run_test", ts("2026-08-01"), "prj_0" if i > 4 else None) for i in range(10)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["product_events"]).write.parquet(str(tmp_path / "in"))
    users = spark.createDataFrame([("u1", "org_1", None, None, None, None)], TABLE_SCHEMAS["users"])
    assert run_clean_events_stream(spark, str(tmp_path / "in"), users, str(tmp_path / "state")).count() == 5
    assert not (tmp_path / "state/_checkpoint/state").exists()


def test_small_outcome_files_share_a_publication(spark, tmp_path):
    rows = [(f"o{i}", f"2026-08-1{i} 10:00:00", "org_1", "2026-08-10", "no_reply" if i < 8 else "not_now", None, "False", "rep") for i in range(9)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["pqa_outcomes"]).repartition(3).write.parquet(str(tmp_path / "in"))
    latest = run_latest_outcomes_stream(spark, str(tmp_path / "in"), str(tmp_path / "state")).collect()
    assert [(r["outcome"], r["n_times_logged"]) for r in latest] == [("not_now", 9)]
    assert [f.name for f in (tmp_path / "state/latest_outcomes").iterdir() if f.name.startswith("version=")] == ["version=1"]
