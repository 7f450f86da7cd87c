SELECT *, json_object('user_id', user_id, 'alert', 'potential fraud detected')::VARCHAR AS value
FROM topic_velocity
WHERE n_items >= 2
