SELECT
    date_trunc('hour', arrived_at) AS arrival_hour,
    count(*) AS n_records,
    count(*) FILTER (NOT readable) AS n_unreadable,
    count(*) FILTER (readable AND coalesce(user_id, '') = '') AS n_no_user,
    count(*) FILTER (user_id <> '' AND u.id IS NULL) AS n_unmatched,
    count(u.id) AS n_enriched
FROM topic t
LEFT JOIN shop_users u ON u.id = t.id
GROUP BY ALL
