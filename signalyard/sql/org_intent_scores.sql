-- Organization intent scores per run date: eligible organizations (active, plan not enterprise in any
-- case), pipelines created in the 90-day window times the pipeline rule's weight plus event usage points
-- per user, buying points, percent ranks per run date and the box; the contact is the rank-1 user
-- scoring above 0.
WITH staged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY project_id IS NULL, project_id, user_id IS NULL, user_id,
                     organization_id IS NULL, organization_id, event_name IS NULL, event_name,
                     event_timestamp IS NULL, event_timestamp, plan_type IS NULL, plan_type,
                     country IS NULL, country, device_type IS NULL, device_type, source IS NULL, source
        ) AS rn
        FROM product_events
    ) WHERE rn = 1
),
flagged AS (
    SELECT
        e.event_id, e.user_id,
        coalesce(e.organization_id, u.organization_id) AS organization_id,
        e.organization_id IS NULL AS organization_was_filled,
        e.event_name,
        e.event_name IN ('signup', 'visit_pricing', 'view_docs', 'connect_repository', 'create_project',
                         'first_pipeline', 'run_workflow', 'run_test', 'successful_pipeline',
                         'failed_pipeline', 'invite_member', 'use_parallelism', 'start_trial') AS is_valid_event_name,
        e.event_timestamp,
        e.event_timestamp < TIMESTAMPTZ '2026-09-01 00:00:00+00' AS is_within_data_period,
        CAST(row_number() OVER (PARTITION BY e.user_id, e.event_name
                                ORDER BY e.event_timestamp, e.event_id) AS INTEGER) AS user_event_occurrence
    FROM staged e
    LEFT JOIN users u ON u.user_id = e.user_id
),
clean AS (
    SELECT event_id, user_id, organization_id, organization_was_filled, event_name, event_timestamp,
           user_event_occurrence
    FROM flagged
    WHERE coalesce(is_valid_event_name AND is_within_data_period
                   AND NOT (event_name IN ('signup', 'first_pipeline', 'start_trial') AND user_event_occurrence > 1),
                   false)
),
run_dates AS (
    SELECT * FROM (VALUES (DATE '2026-08-10'), (DATE '2026-08-17'), (DATE '2026-08-24'), (DATE '2026-08-31')) t(run_date)
),
windows AS (
    SELECT run_date, CAST(run_date - INTERVAL 89 DAY AS TIMESTAMP) AS lo, CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP) AS hi
    FROM run_dates
),
scored AS (
    SELECT e.event_id, w.run_date, e.user_id, e.organization_id, e.event_name, e.event_timestamp,
           r.family, r.weight, r.in_org_score, r.in_user_score
    FROM clean e
    JOIN windows w ON (e.event_timestamp AT TIME ZONE 'UTC') >= w.lo AND (e.event_timestamp AT TIME ZONE 'UTC') < w.hi
    JOIN signal_weights r ON r.behavior = e.event_name AND r.source = 'event'
),
pipes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY pipeline_id
            ORDER BY created_at NULLS LAST, updated_at NULLS LAST, status NULLS LAST, project_id NULLS LAST,
                     organization_id NULLS LAST, branch NULLS LAST, trigger_type NULLS LAST) AS rn
        FROM pipelines) WHERE rn = 1
),
pipe_counts AS (
    SELECT p.organization_id, w.run_date, count(*) AS pipelines_run
    FROM pipes p JOIN windows w
      ON (p.created_at AT TIME ZONE 'UTC') >= w.lo AND (p.created_at AT TIME ZONE 'UTC') < w.hi
    WHERE p.organization_id IS NOT NULL
    GROUP BY 1, 2
),
heads AS (
    SELECT organization_id, count(*) AS n_users FROM users WHERE organization_id IS NOT NULL GROUP BY 1
),
points AS (
    SELECT organization_id, run_date,
           sum(CASE WHEN family = 'usage' THEN weight ELSE 0 END) AS ev_usage,
           sum(CASE WHEN family = 'buying' THEN weight ELSE 0 END) AS ev_buying
    FROM scored WHERE in_org_score AND organization_id IS NOT NULL GROUP BY 1, 2
),
user_points AS (
    SELECT user_id, run_date,
           sum(CASE WHEN family IN ('usage', 'buying') THEN weight ELSE 0 END) AS score,
           max(event_timestamp) AS last_event_at
    FROM scored WHERE in_user_score GROUP BY 1, 2
),
ranked_users AS (
    SELECT u.user_id, u.organization_id, w.run_date, coalesce(p.score, 0) AS score,
           row_number() OVER (PARTITION BY u.organization_id, w.run_date
                              ORDER BY coalesce(p.score, 0) DESC, p.last_event_at DESC NULLS LAST, u.user_id) AS rn
    FROM users u CROSS JOIN run_dates w
    LEFT JOIN user_points p ON p.user_id = u.user_id AND p.run_date = w.run_date
),
contacts AS (
    SELECT organization_id, run_date, user_id AS contact_user_id FROM ranked_users WHERE rn = 1 AND score > 0
),
rule AS (
    SELECT weight FROM signal_weights WHERE behavior = 'pipelines_run' AND source = 'ci' LIMIT 1
),
base AS (
    SELECT o.organization_id, w.run_date, o.plan_type,
           coalesce(h.n_users, 0)::BIGINT AS n_users,
           coalesce(c.pipelines_run, 0)::BIGINT AS pipelines_run,
           coalesce(pt.ev_usage, 0)::BIGINT AS event_usage_points,
           (coalesce(c.pipelines_run, 0) * r.weight)::DOUBLE
             + CASE WHEN coalesce(h.n_users, 0) > 0 THEN coalesce(pt.ev_usage, 0)::DOUBLE / h.n_users ELSE 0.0 END
             AS usage_score,
           coalesce(pt.ev_buying, 0)::DOUBLE AS buying_score,
           k.contact_user_id
    FROM organizations o
    CROSS JOIN run_dates w
    CROSS JOIN rule r
    LEFT JOIN heads h ON h.organization_id = o.organization_id
    LEFT JOIN pipe_counts c ON c.organization_id = o.organization_id AND c.run_date = w.run_date
    LEFT JOIN points pt ON pt.organization_id = o.organization_id AND pt.run_date = w.run_date
    LEFT JOIN contacts k ON k.organization_id = o.organization_id AND k.run_date = w.run_date
    WHERE coalesce(o.is_active AND lower(o.plan_type) <> 'enterprise', false)
),
pct AS (
    SELECT *, usage_score + buying_score AS intent_score,
           percent_rank() OVER (PARTITION BY run_date ORDER BY usage_score) AS usage_pct_rank,
           percent_rank() OVER (PARTITION BY run_date ORDER BY buying_score) AS buying_pct_rank
    FROM base
)
SELECT organization_id, run_date, plan_type, n_users, pipelines_run, event_usage_points, usage_score, buying_score,
       intent_score, usage_pct_rank, buying_pct_rank,
       CASE WHEN usage_pct_rank >= 2.0 / 3 AND buying_pct_rank >= 2.0 / 3 THEN 'pqa'
            WHEN usage_pct_rank >= 2.0 / 3 THEN 'heavy_user'
            WHEN buying_pct_rank >= 2.0 / 3 THEN 'tyre_kicker'
            ELSE 'not_now' END AS quadrant,
       usage_pct_rank >= 2.0 / 3 AND buying_pct_rank >= 2.0 / 3 AS is_pqa,
       contact_user_id
FROM pct
