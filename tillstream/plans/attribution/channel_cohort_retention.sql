WITH entries AS (
    SELECT
        user_id, ts, seq, own_channel AS marketing_channel,
        date_trunc('week', ts)::DATE AS cohort_week
    FROM history
    WHERE user_id <> '' AND event_name = 'visit'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY marketing_channel, cohort_week) AS cohort_size
    FROM entries
)
SELECT
    marketing_channel, cohort_week,
    ((h.ts::DATE - cohort_week) // 7)::INTEGER AS week_no,
    cohort_size,
    count(DISTINCT user_id) AS n_active,
    count(DISTINCT user_id) FILTER (event_name = 'order_confirmed') AS n_buyers
FROM cohorts c
JOIN history h USING (user_id)
WHERE (h.ts, h.seq) >= (c.ts, c.seq)
GROUP BY ALL
