WITH timely AS (FROM topic_adds WHERE arrived_at <= ts + INTERVAL 10 MINUTES)
SELECT
    a.seq, a.user_id, count(DISTINCT b.item_url) AS n_items,
    CASE WHEN n_items >= 2 THEN 'alert' ELSE 'clear' END AS status
FROM timely a
JOIN timely b ON b.user_id = a.user_id AND b.ts BETWEEN a.ts - INTERVAL 5 SECONDS AND a.ts
WHERE b.ts < a.ts OR b.seq <= a.seq
GROUP BY a.seq, a.user_id
UNION ALL
SELECT seq, user_id, NULL, 'late' FROM topic_adds ANTI JOIN timely USING (seq)
