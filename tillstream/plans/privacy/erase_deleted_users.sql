WITH deleted AS (
    SELECT id FROM changes GROUP BY id
    HAVING arg_max(change_kind, (changed_at, change_id)) = 'delete'
)
SELECT seq, ts, user_id, event_name, page, item_url, order_email, channel, order_id
FROM history
ANTI JOIN deleted USING (id)
