-- A day may have fewer files than this bound, but not while it has at most 500,000 rows.
SELECT
    seq, ts, ts::DATE AS event_date, user_id, event_name, page, item_url, order_email, channel,
    ceil(count(*) OVER (PARTITION BY ts::DATE) / 500000)::BIGINT AS n_day_files
FROM topic
