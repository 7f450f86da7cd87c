SELECT
    job_name, b.partition_id, make_timestamp(epoch_us(finished_at)) AS finished_at, read_until,
    max(record_offset) + 1 AS topic_end,
    greatest(coalesce(topic_end - read_until, 0), 0) AS lag_offsets
FROM (
    SELECT job_name, partition_id, finished_at, max(until_offset) AS read_until
    FROM job_batches GROUP BY ALL
) b
LEFT JOIN event_records r ON r.partition_id = b.partition_id AND r.arrived_at <= b.finished_at
GROUP BY job_name, b.partition_id, b.finished_at, read_until
