-- Views that the definitions share. All times are turned into plain timestamps in UTC.
WITH payloads AS (
    SELECT
        * REPLACE (
            make_timestamp(epoch_us(ts)) AS ts,
            make_timestamp(epoch_us(arrived_at)) AS arrived_at
        ),
        decode(value, 'replace') AS sent,
        coalesce(json_valid(sent) AND regexp_matches(sent, '^\s*\{'), false) AS readable,
        CASE WHEN readable THEN sent END AS payload,
        -- Reversed, so that the last of a repeated name is found first.
        list_reverse(json_keys(payload)) AS names,
        list_reverse(json_extract_string(payload, '$.*')) AS texts
    FROM event_records
),
topic AS (
    SELECT
        seq, ts, arrived_at, partition_id, record_offset, value, readable,
        texts[list_position(names, 'user_id')] AS user_id,
        texts[list_position(names, 'event_name')] AS event_name,
        texts[list_position(names, 'page')] AS page,
        texts[list_position(names, 'item_url')] AS item_url,
        texts[list_position(names, 'order_email')] AS order_email,
        texts[list_position(names, 'channel')] AS channel,
        texts[list_position(names, 'order_id')] AS order_id,
        coalesce(nullif(channel, ''), 'organic') AS own_channel,
        try_cast(regexp_extract(user_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM payloads
),
history AS (
    SELECT DISTINCT
        * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
        coalesce(nullif(channel, ''), 'organic') AS own_channel,
        try_cast(regexp_extract(user_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM event_history
),
changes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
    FROM user_changes
),
verdicts AS (
    SELECT user_id, is_fraud AS verdict, make_timestamp(epoch_us(reviewed_at)) AS decided_at
    FROM fraud_reviews
    WHERE user_id <> '' AND is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
topic_adds AS (
    SELECT seq, ts, arrived_at, user_id, item_url
    FROM topic
    WHERE event_name = 'add_to_cart' AND user_id <> '' AND item_url <> ''
),
history_adds AS (
    SELECT seq, ts, user_id, id, item_url
    FROM history
    WHERE event_name = 'add_to_cart' AND user_id <> '' AND item_url <> ''
),
topic_velocity AS (
    SELECT a.seq, a.ts, a.user_id, count(DISTINCT b.item_url) AS n_items
    FROM topic_adds a
    JOIN topic_adds b
        ON b.user_id = a.user_id AND b.ts BETWEEN a.ts - INTERVAL 5 SECONDS AND a.ts
    WHERE b.ts < a.ts OR b.seq <= a.seq
    GROUP BY ALL
),
history_velocity AS (
    SELECT a.seq, a.ts, a.user_id, a.id, count(DISTINCT b.item_url) AS n_items
    FROM history_adds a
    JOIN history_adds b
        ON b.user_id = a.user_id AND b.ts BETWEEN a.ts - INTERVAL 5 SECONDS AND a.ts
    WHERE b.ts < a.ts OR b.seq <= a.seq
    GROUP BY ALL
),
topic_orders AS (
    SELECT
        seq, ts, user_id, order_id,
        first_value(CASE WHEN event_name = 'visit' THEN own_channel END IGNORE NULLS)
            OVER (PARTITION BY user_id ORDER BY ts, seq) AS first_channel,
        coalesce(first_channel, 'organic') AS marketing_channel
    FROM topic
    QUALIFY event_name = 'order_confirmed'
),
history_orders AS (
    SELECT
        seq, ts, user_id, id, order_id,
        coalesce(
            first_value(CASE WHEN event_name = 'visit' THEN own_channel END IGNORE NULLS)
                OVER (PARTITION BY user_id ORDER BY ts, seq),
            'organic'
        ) AS marketing_channel
    FROM history
    QUALIFY event_name = 'order_confirmed'
),
journey_steps AS (
    SELECT
        *,
        count(*) FILTER (event_name = 'order_confirmed') OVER (
            PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS journey_no
    FROM history
    WHERE user_id <> '' AND event_name IN ('visit', 'order_confirmed')
),
touches AS (
    SELECT
        o.seq AS order_seq, o.ts AS order_ts, o.user_id,
        coalesce(v.own_channel, 'organic') AS channel,
        coalesce(v.ts, o.ts) AS ts,
        coalesce(v.seq, o.seq) AS seq
    FROM journey_steps o
    LEFT JOIN journey_steps v
        ON v.user_id = o.user_id AND v.journey_no = o.journey_no AND v.event_name = 'visit'
    WHERE o.event_name = 'order_confirmed'
),
addresses AS (
    SELECT DISTINCT
        user_id,
        translate(
            trim(order_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS address
    FROM history
    WHERE event_name = 'order_confirmed' AND user_id <> '' AND contains(order_email, '@')
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM addresses a
    JOIN addresses b USING (address)
)
