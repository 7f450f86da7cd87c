SELECT
    seq, user_id, event_name, own_channel,
    first_value(CASE WHEN event_name = 'visit' THEN own_channel END IGNORE NULLS)
        OVER (PARTITION BY user_id ORDER BY ts, seq) AS first_channel
FROM history
