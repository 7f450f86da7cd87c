WITH RECURSIVE reached (user_id, n_links, nearest_source) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM verdicts WHERE verdict
    UNION ALL
    SELECT l.other, min(r.n_links) + 1, min(r.nearest_source)
    FROM reached r
    JOIN links l USING (user_id)
    WHERE l.other NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY l.other
)
FROM reached
