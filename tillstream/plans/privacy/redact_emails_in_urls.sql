SELECT
    seq,
    regexp_replace(page, address, '[Redacted]', 'g') AS page,
    regexp_replace(item_url, address, '[Redacted]', 'g') AS item_url,
    '[Redacted]' AS order_email,
    len(regexp_extract_all(concat(h.page, ' ', h.item_url), address)) AS n_redacted
FROM (SELECT *, '[A-Za-z0-9._+-]+(@|%40)[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+' AS address FROM history) h
