SELECT seq, ts, user_id, n_items, 'potential fraud detected' AS alert
FROM history_velocity
WHERE n_items >= 5
