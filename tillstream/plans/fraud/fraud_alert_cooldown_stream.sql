WITH RECURSIVE candidates AS MATERIALIZED (FROM topic_velocity WHERE n_items >= 2),
sent AS (
    SELECT user_id, min(ts) AS ts, arg_min(seq, (ts, seq)) AS seq FROM candidates GROUP BY user_id
    UNION ALL
    SELECT c.user_id, min(c.ts), arg_min(c.seq, (c.ts, c.seq))
    FROM sent s
    JOIN candidates c ON c.user_id = s.user_id AND c.ts >= s.ts + INTERVAL 10 MINUTES
    GROUP BY c.user_id
)
FROM candidates SEMI JOIN sent USING (seq)
