WITH nearby AS (
    SELECT *, time_bucket(INTERVAL 5 SECONDS, ts) + to_seconds(unnest([0, 5, 10])) AS sweep
    FROM topic_adds
),
sweeps AS (
    SELECT
        sweep, count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, item_url)) AS n_entries
    FROM nearby
    WHERE ts BETWEEN sweep - INTERVAL 5 SECONDS AND sweep
    GROUP BY sweep
)
SELECT
    date_trunc('hour', sweep) AS sweep_hour, count(*) AS n_sweeps,
    max(n_users) AS peak_users, max(n_entries) AS peak_entries
FROM sweeps
GROUP BY ALL
