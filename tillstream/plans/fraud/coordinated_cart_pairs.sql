SELECT
    a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.item_url) AS n_items,
    min(least(a.ts, b.ts)) AS first_ts, max(greatest(a.ts, b.ts)) AS last_ts
FROM history_adds a
JOIN history_adds b
    ON b.item_url = a.item_url AND a.user_id < b.user_id
    AND b.ts BETWEEN a.ts - INTERVAL 5 SECONDS AND a.ts + INTERVAL 5 SECONDS
GROUP BY ALL
HAVING n_items >= 3
