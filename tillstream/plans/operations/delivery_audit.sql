WITH deliveries AS (SELECT DISTINCT * FROM job_batches),
owed AS (
    SELECT
        partition_id, record_offset,
        unnest((SELECT list(DISTINCT job_name) FROM deliveries)) AS job_name
    FROM event_records
),
covered AS (
    SELECT o.job_name, o.partition_id, record_offset, count(d.job_name) AS times
    FROM owed o
    LEFT JOIN deliveries d
        ON d.job_name = o.job_name AND d.partition_id = o.partition_id
        AND from_offset <= record_offset AND record_offset < until_offset
    GROUP BY ALL
),
reaches AS (SELECT job_name, partition_id, max(until_offset) AS reach FROM deliveries GROUP BY ALL)
SELECT
    job_name, partition_id,
    count(*) FILTER (times = 1) AS n_once,
    count(*) FILTER (times > 1) AS n_repeated,
    count(*) FILTER (times = 0 AND record_offset < reach) AS n_skipped,
    count(*) FILTER (times = 0 AND (record_offset < reach) IS NOT TRUE) AS n_pending
FROM covered
LEFT JOIN reaches USING (job_name, partition_id)
GROUP BY ALL
