SELECT
    partition_id, arrived_at::DATE AS arrival_date,
    count(*) AS n_records,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
    coalesce(sum(unused), 0)::BIGINT AS n_missing_offsets,
    max(wait) AS longest_wait_seconds
FROM (
    SELECT
        *,
        record_offset - lag(record_offset) OVER in_turn - 1 AS unused,
        (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER in_turn)) / 1e6 AS wait
    FROM topic
    WINDOW in_turn AS (PARTITION BY partition_id ORDER BY record_offset)
)
GROUP BY ALL
