WITH latest AS (
  SELECT user_id, coalesce(nullif(arg_max(coalesce(display_name, ''), fetched_at), ''), nullif(arg_max(coalesce(real_name, ''), fetched_at), '')) AS member_name
  FROM members GROUP BY user_id)
SELECT q_pax_id, member_name, latest.user_id IS NOT NULL AS known
FROM (SELECT DISTINCT q_pax_id FROM slots WHERE q_pax_id IS NOT NULL) LEFT JOIN latest ON q_pax_id = latest.user_id
