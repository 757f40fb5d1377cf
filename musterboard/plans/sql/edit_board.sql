WITH s AS (
  SELECT DISTINCT *,
    CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
         ELSE replace(event_time, ':', '') END AS nt
  FROM slots WHERE event_date > DATE '2026-03-04' AND event_date <= DATE '2026-03-04' + INTERVAL 84 DAY)
SELECT s.ao_channel_id, v.ao_display_name, s.event_date, s.event_time,
       CAST(s.event_date AS TIMESTAMP) + to_minutes(CAST(substr(nt, 1, 2) AS INTEGER) * 60 + CAST(substr(nt, 3, 2) AS INTEGER)) AS start_ts,
       s.q_pax_id IS NULL AS is_open,
       CASE WHEN s.q_pax_id IS NULL THEN 'OPEN!' ELSE s.q_pax_name END AS status,
       strftime(s.event_date, '%a, %m-%d') || ' @ ' || nt || ': ' ||
         coalesce(CASE WHEN s.q_pax_id IS NULL THEN 'OPEN!' ELSE s.q_pax_name END, 'None') AS label
FROM s JOIN venues v USING (ao_channel_id)
