WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, item_url FROM history_adds)
    QUALIFY size >= 5
)
SELECT
    a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
    n_common / (a.size + b.size - n_common) AS similarity
FROM sets a
JOIN sets b ON b.item_url = a.item_url AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.75
