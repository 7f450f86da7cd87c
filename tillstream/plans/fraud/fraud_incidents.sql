WITH alerts AS (
    SELECT
        *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 60 SECONDS AS opens
    FROM history_velocity
    WHERE n_items >= 2
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS incident_no
    FROM alerts
)
SELECT
    user_id, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS n_alerts, max(n_items) AS peak_items
FROM numbered
GROUP BY user_id, incident_no
