SELECT
    a.seq, a.ts, a.user_id,
    count(DISTINCT b.item_url) FILTER (b.ts >= a.ts - INTERVAL 5 SECONDS) AS n_items,
    count(DISTINCT b.item_url) AS n_items_24h
FROM topic_adds a
JOIN topic_adds b ON b.user_id = a.user_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOURS AND a.ts
WHERE b.ts < a.ts OR b.seq <= a.seq
GROUP BY ALL
