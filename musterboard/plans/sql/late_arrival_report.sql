WITH firsts AS (
  SELECT seq, any_value(region_schema) AS region_schema, any_value(user_id) AS user_id, any_value(action_ts) AS action_ts, min(received_at) AS first_received_at
  FROM interactions GROUP BY seq),
later AS (
  SELECT *, min(first_received_at) OVER (ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_arrival FROM firsts)
SELECT seq, region_schema, user_id, action_ts, first_received_at, date_diff('microsecond', action_ts, first_received_at) / 1e6 AS delay_seconds,
       coalesce(next_arrival < first_received_at, false) AS overtaken
FROM later WHERE date_diff('microsecond', action_ts, first_received_at) > 300000000
