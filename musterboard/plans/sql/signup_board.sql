WITH s AS (
  SELECT DISTINCT *,
    CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
         ELSE replace(event_time, ':', '') END AS nt
  FROM slots WHERE event_date > DATE '2026-03-04' AND event_date <= DATE '2026-03-04' + INTERVAL 70 DAY)
SELECT ao_channel_id, event_date, event_time,
       CAST(event_date AS TIMESTAMP) + to_minutes(CAST(substr(nt, 1, 2) AS INTEGER) * 60 + CAST(substr(nt, 3, 2) AS INTEGER)) AS start_ts,
       q_pax_id IS NULL AS is_open,
       CASE WHEN q_pax_id IS NULL THEN 'OPEN!' ELSE q_pax_name END AS status,
       strftime(event_date, '%a, %m-%d') || ' @ ' || nt || ': ' ||
         coalesce(CASE WHEN q_pax_id IS NULL THEN 'OPEN!' ELSE q_pax_name END, 'None') AS label
FROM s
