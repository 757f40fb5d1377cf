SELECT seq, any_value(user_id) AS user_id, any_value(region_schema) AS region_schema, any_value(action_ts) AS action_ts,
       any_value(payload) AS payload, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS deliveries
FROM interactions GROUP BY seq
