WITH latest AS (
  SELECT user_id, coalesce(nullif(arg_max(coalesce(display_name, ''), fetched_at), ''), nullif(arg_max(coalesce(real_name, ''), fetched_at), '')) AS current_name
  FROM members GROUP BY user_id)
SELECT ao_channel_id, event_date, event_time, q_pax_id, q_pax_name AS stored_name, current_name
FROM (SELECT DISTINCT * FROM slots) JOIN latest ON q_pax_id = user_id WHERE q_pax_name IS DISTINCT FROM current_name
