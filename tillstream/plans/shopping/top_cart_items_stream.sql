SELECT
    event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY n_users DESC, item_url))::INTEGER
        AS item_rank,
    item_url, n_users, n_adds
FROM (
    SELECT ts::DATE AS event_date, item_url, count(DISTINCT user_id) AS n_users, count(*) AS n_adds
    FROM topic_adds
    GROUP BY ALL
)
QUALIFY item_rank <= 10
