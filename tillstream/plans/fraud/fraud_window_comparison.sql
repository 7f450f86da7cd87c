WITH windows AS (
    SELECT user_id, floor(epoch(ts))::BIGINT - back AS start, count(DISTINCT item_url) AS n_items
    FROM (SELECT *, unnest(range(5)) AS back FROM history_adds)
    GROUP BY ALL
)
SELECT
    user_id,
    max(n_items) FILTER (start % 5 = 0) AS peak_fixed,
    max(n_items) AS peak_sliding,
    peak_trailing
FROM windows
JOIN (SELECT user_id, max(n_items) AS peak_trailing FROM history_velocity GROUP BY ALL)
    USING (user_id)
WHERE peak_trailing >= 2
GROUP BY ALL
