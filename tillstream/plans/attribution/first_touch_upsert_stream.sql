SELECT user_id, own_channel AS marketing_channel, ts AS first_ts, seq AS first_seq, origin
FROM (
    SELECT *, 'history' AS origin FROM history
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM topic
)
WHERE event_name = 'visit'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq, origin) = 1
