WITH views AS (
    SELECT user_id, ts, seq, regexp_extract(page, '^[^?#]*') AS path
    FROM history
    WHERE user_id <> '' AND path <> ''
),
moves AS (
    SELECT
        path AS from_page,
        CASE WHEN lead(ts) OVER in_turn <= ts + INTERVAL 30 MINUTES THEN lead(path) OVER in_turn END
            AS to_page
    FROM views
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT
    from_page, to_page, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
GROUP BY from_page, to_page
