WITH s AS (
  SELECT DISTINCT *,
    CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
         ELSE replace(event_time, ':', '') END AS nt
  FROM slots WHERE q_pax_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY q_pax_id ORDER BY event_date, nt, ao_channel_id, event_time) AS rn FROM s),
marks AS (SELECT q_pax_id, count(*) FILTER (WHERE event_special = 'First Lead') AS n_first_lead_marks FROM s GROUP BY 1)
SELECT r.q_pax_id, r.ao_channel_id, r.event_date AS first_date, r.event_time AS first_time,
       coalesce(r.event_special = 'First Lead', false) AS marked, m.n_first_lead_marks
FROM r JOIN marks m USING (q_pax_id) WHERE r.rn = 1
