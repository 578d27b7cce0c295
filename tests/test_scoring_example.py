"""The hand-worked scoring example: four eligible organizations, two boundary ranks at exactly 2/3."""

import datetime as dt

import pytest

from signalyard.config import DEFAULT_CONFIG
from signalyard.operators import activation as A
from signalyard.operators import quality as Q
from signalyard.plans.build import ScoreBuild

from frames import event, ts, write_tables

RUN = dt.date(2026, 8, 31)
DAY = "2026-08-20"


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    created = ts("2025-01-01")
    orgs = [("org_A", "A", "US", "free", created, True), ("org_B", "B", "US", "scale", created, True),
            ("org_C", "C", "US", "Performance", created, True), ("org_D", "D", "US", "free", created, True),
            ("org_E", "E", "US", "Enterprise", created, True), ("org_F", "F", "US", "free", created, False)]
    users = [(u, o, "US", "laptop", "docs", created) for u, o in
             [("a1", "org_A"), ("a2", "org_A"), ("b1", "org_B"), ("c1", "org_C"), ("e1", "org_E"), ("f1", "org_F")]]
    evs = [("a1", "org_A", "use_parallelism"), ("a1", "org_A", "visit_pricing"), ("a2", "org_A", "start_trial"),
           ("a2", "org_A", "view_docs"), ("b1", "org_B", "invite_member"), ("c1", "org_C", "visit_pricing"),
           ("c1", "org_C", "visit_pricing"), ("c1", "org_C", "run_test")]
    evs += [("e1", "org_E", "use_parallelism")] * 5 + [("f1", "org_F", "start_trial"), ("f1", "org_F", "visit_pricing")]
    events = [event(f"evt_{i:03d}", u, o, n, ts(DAY, f"10:{i:02d}:00")) for i, (u, o, n) in enumerate(evs)]
    pipes = [(f"pl_{o}_{i}", "prj_1", o, ts(DAY), ts(DAY), "success", "main", "push")
             for o, k in [("org_A", 3), ("org_B", 5), ("org_D", 1), ("org_E", 9), ("org_F", 9)] for i in range(k)]
    write_tables(spark, folder, {"organizations": orgs, "users": users, "product_events": events, "pipelines": pipes})
    return ScoreBuild.open(spark, str(folder), DEFAULT_CONFIG.with_run_dates([RUN]))


def test_scores_boxes_and_contacts(build):
    got = {r["organization_id"]: r for r in build.org_scores.collect()}
    assert sorted(got) == ["org_A", "org_B", "org_C", "org_D"]
    expect = {"org_A": (8.5, 7.0, 1.0, 1.0, "pqa", "a1"), "org_B": (8.0, 0.0, 2 / 3, 0.0, "heavy_user", "b1"),
              "org_C": (0.0, 4.0, 0.0, 2 / 3, "tyre_kicker", "c1"), "org_D": (1.0, 0.0, 1 / 3, 0.0, "not_now", None)}
    for org, (usage, buying, ur, br, box, contact) in expect.items():
        r = got[org]
        assert r["usage_score"] == pytest.approx(usage)
        assert r["buying_score"] == pytest.approx(buying)
        assert r["usage_pct_rank"] == pytest.approx(ur)
        assert r["buying_pct_rank"] == pytest.approx(br)
        assert r["quadrant"] == box
        assert r["contact_user_id"] == contact


def test_reasons_and_text(build):
    reasons = build.signal_reasons.collect()
    assert len(reasons) == 24
    picked = sorted((r["organization_id"], r["reason_rank"], r["signal"]) for r in reasons if r["is_reason"])
    assert picked == [("org_A", 1, "start_trial"), ("org_A", 2, "use_parallelism"), ("org_A", 3, "view_docs"),
                      ("org_B", 1, "pipelines_run"), ("org_B", 2, "invite_member"), ("org_C", 1, "visit_pricing")]
    second = [r["reason_text"] for r in reasons if r["organization_id"] == "org_A" and r["reason_rank"] == 2]
    assert second == ["use_parallelism: 1 in 90 days (0.5 per user), above 100% of eligible orgs"]


def test_checks_pass_on_a_correct_build(build):
    assert Q.points_add_up(build.org_scores, build.signal_reasons).count() == 0
    assert Q.reason_rule(build.signal_reasons).count() == 0
    product = A.product_users(build.user_scores, build.org_scores)
    assert Q.one_contact_per_pqa(build.org_scores, product).count() == 0
    crm = A.crm_accounts(build.org_scores, build.signal_reasons)
    assert Q.crm_matches_scores(build.org_scores, crm).count() == 0
    row = crm.where("organization_id = 'org_A'").first()
    assert (row["pqa_status"], row["intent_score"], row["usage_beats_pct"]) == ("PQA", 15.5, 100)


def test_user_ranks_within_org(build):
    rows = {(r["user_id"]): r for r in build.user_scores.collect()}
    assert rows["a1"]["rank_in_org"] == 1 and rows["a1"]["is_contact"]
    assert rows["a2"]["rank_in_org"] == 2 and not rows["a2"]["is_contact"]
    assert rows["a1"]["user_intent_score"] == 12 and rows["a2"]["user_intent_score"] == 6
