-- Per valid behaviour: clean events, distinct users and their share of all users, zero-filled.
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
)
, names AS (
    SELECT * FROM (VALUES ('signup'), ('visit_pricing'), ('view_docs'), ('connect_repository'), ('create_project'),
                          ('first_pipeline'), ('run_workflow'), ('run_test'), ('successful_pipeline'),
                          ('failed_pipeline'), ('invite_member'), ('use_parallelism'), ('start_trial')) t(event_name)
),
per AS (
    SELECT event_name, count(*) AS events, count(DISTINCT user_id) AS users FROM clean GROUP BY 1
)
SELECT n.event_name, coalesce(p.events, 0) AS events, coalesce(p.users, 0) AS users,
       coalesce(p.users, 0)::DOUBLE / nullif((SELECT count(*) FROM users), 0) AS share_of_users
FROM names n LEFT JOIN per p ON p.event_name = n.event_name
