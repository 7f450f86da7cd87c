-- HMAC-SHA-256 under the example key, the bytes 0 to 31, padded with zeros to one block.
WITH pads AS (
    SELECT
        unhex(string_agg(printf('%02x', xor(if(n < 32, n, 0), 54)), '' ORDER BY n)) AS inner_pad,
        unhex(string_agg(printf('%02x', xor(if(n < 32, n, 0), 92)), '' ORDER BY n)) AS outer_pad
    FROM range(64) bytes(n)
),
texts AS (
    SELECT
        *,
        (SELECT inner_pad FROM pads) AS inner_pad,
        (SELECT outer_pad FROM pads) AS outer_pad,
        translate(
            trim(order_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS email
    FROM history
)
SELECT
    seq, ts, event_name, channel,
    sha256(outer_pad || unhex(sha256(inner_pad || encode(nullif(user_id, ''))))) AS user_token,
    sha256(outer_pad || unhex(sha256(inner_pad || encode(nullif(email, ''))))) AS email_token
FROM texts
