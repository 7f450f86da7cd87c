WITH rules AS (
    SELECT lookback_seconds, unnest([2, 3, 4, 5]) AS min_items
    FROM (SELECT unnest([2, 5, 10, 60]) AS lookback_seconds)
),
counts AS (
    SELECT a.lookback_seconds, a.seq, a.user_id, count(DISTINCT b.item_url) AS n_items
    FROM (SELECT *, unnest([2, 5, 10, 60]) AS lookback_seconds FROM history_adds) a
    JOIN history_adds b
        ON b.user_id = a.user_id AND b.ts BETWEEN a.ts - to_seconds(lookback_seconds) AND a.ts
    WHERE b.ts < a.ts OR b.seq <= a.seq
    GROUP BY ALL
)
SELECT
    r.lookback_seconds, r.min_items,
    count(seq) AS n_alerts,
    count(DISTINCT user_id) AS n_flagged,
    count(DISTINCT user_id) FILTER (verdict) AS n_caught,
    count(DISTINCT user_id) FILTER (NOT verdict) AS n_false,
    (SELECT count(*) FROM verdicts WHERE verdict) - n_caught AS n_missed
FROM rules r
LEFT JOIN counts c ON c.lookback_seconds = r.lookback_seconds AND c.n_items >= r.min_items
LEFT JOIN verdicts USING (user_id)
GROUP BY r.lookback_seconds, r.min_items
