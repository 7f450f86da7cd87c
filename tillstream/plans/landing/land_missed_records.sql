SELECT
    seq, ts,
    CASE
        WHEN record_offset < (
            SELECT max(until_offset) FROM job_batches b
            WHERE job_name = 'land' AND b.partition_id = t.partition_id
        ) THEN 'skipped'
        ELSE 'pending'
    END AS cause,
    user_id, event_name, page, item_url, order_email, channel
FROM topic t
WHERE NOT EXISTS (
    FROM job_batches b
    WHERE job_name = 'land' AND b.partition_id = t.partition_id
        AND from_offset <= t.record_offset AND t.record_offset < until_offset
)
