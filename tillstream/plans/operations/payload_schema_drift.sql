WITH members AS (
    SELECT
        ts,
        unnest(list_distinct(names)) AS field_name,
        list_reverse(json_type(payload, '$.*'))[list_position(names, field_name)] AS kind
    FROM payloads
)
SELECT
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_records, min(ts) AS first_seen, max(ts) AS last_seen,
    field_name
        IN ('user_id', 'event_name', 'page', 'item_url', 'order_email', 'channel', 'order_id')
        AS declared
FROM members
GROUP BY ALL
