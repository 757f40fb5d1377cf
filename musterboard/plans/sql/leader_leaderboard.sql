WITH s AS (
  SELECT DISTINCT * FROM slots
  WHERE q_pax_id IS NOT NULL AND event_date BETWEEN DATE '2026-03-04' - INTERVAL 364 DAY AND DATE '2026-03-04'),
c AS (
  SELECT region_schema, q_pax_id, count(*) AS n_led, min(event_date) AS first_date, max(event_date) AS last_date
  FROM s GROUP BY 1, 2),
m AS (
  SELECT user_id AS q_pax_id, coalesce(nullif(display_name, ''), nullif(real_name, '')) AS member_name,
         row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn FROM members)
SELECT c.region_schema, c.q_pax_id, m.member_name, c.n_led, c.first_date, c.last_date,
       CAST(dense_rank() OVER (PARTITION BY c.region_schema ORDER BY c.n_led DESC) AS INTEGER) AS leader_rank
FROM c LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (q_pax_id)
