WITH fields AS (
    SELECT
        ts, event_name,
        unnest(['user_id', 'event_name', 'page', 'item_url', 'channel', 'order_id']) AS field_name,
        unnest([user_id, event_name, page, item_url, channel, order_id]) AS content
    FROM topic
),
found AS (
    SELECT
        *,
        len(regexp_extract_all(
            content, '[A-Za-z0-9._+-]+(@|%40)[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'
        )) AS n
    FROM fields
)
SELECT
    field_name, event_name,
    count(*) AS n_records,
    sum(n)::BIGINT AS n_addresses,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    field_name IN ('user_id', 'event_name', 'page') AS is_published
FROM found
WHERE n > 0
GROUP BY field_name, event_name
