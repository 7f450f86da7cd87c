SELECT
    user_id, own_channel AS marketing_channel, ts AS first_ts, seq AS first_seq,
    count(*) OVER (PARTITION BY user_id) AS n_visits
FROM history
WHERE event_name = 'visit'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1
