"""Every job runs on the smallest stored tables and returns its declared columns."""

import pytest

from signalyard.plans import jobs

EXPECTED_COLUMNS = {
    "org_intent_scores": ["organization_id", "run_date", "plan_type", "n_users", "pipelines_run",
                          "event_usage_points", "usage_score", "buying_score", "intent_score", "usage_pct_rank",
                          "buying_pct_rank", "quadrant", "is_pqa", "contact_user_id"],
    "clean_events": ["event_id", "user_id", "organization_id", "organization_was_filled", "event_name",
                     "event_timestamp", "user_event_occurrence"],
    "call_list": ["run_date", "position", "organization_id", "list_size", "plan_type", "n_users", "intent_score",
                  "contact_user_id", "usage_pct_rank", "buying_pct_rank", "reasons", "reason_signals"],
    "cleaning_funnel": ["step", "rule", "rows_affected", "rows_left"],
}

QUICK = ["org_intent_scores", "clean_events", "call_list", "cleaning_funnel", "signal_reasons", "crm_accounts",
         "quality_report", "review_totals", "score_headcount_correlation", "metric_time_series",
         "approx_daily_active_users", "latest_outcomes_stream"]


@pytest.mark.parametrize("name", QUICK)
def test_job_runs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    rows = df.collect()
    if name in EXPECTED_COLUMNS:
        assert df.columns == EXPECTED_COLUMNS[name]
    assert rows is not None


def test_funnel_ends_at_clean_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    funnel = jobs.cleaning_funnel(spark, folder).orderBy("step").collect()
    assert funnel[-1]["rows_left"] == jobs.clean_events(spark, folder).count()
