SELECT
    user_id,
    date_trunc('second', ts) - to_seconds(back) AS window_start,
    date_trunc('second', ts) + to_seconds(5 - back) AS window_end,
    count(DISTINCT item_url) AS n_items,
    count(*) AS n_adds
FROM (SELECT *, unnest(range(5)) AS back FROM topic_adds)
GROUP BY ALL
HAVING n_items >= 2
