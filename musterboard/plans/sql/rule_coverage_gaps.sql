WITH d AS (SELECT CAST(x AS DATE) AS d FROM range(DATE '2026-03-05', DATE '2026-04-02' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
occ AS (
  SELECT r.region_schema, r.ao_channel_id, r.event_day_of_week, r.event_time, d.d AS missing_date,
    CASE WHEN length(replace(r.event_time, ':', '')) < 4 THEN lpad(replace(r.event_time, ':', ''), 4, '0')
         ELSE replace(r.event_time, ':', '') END AS nt
  FROM weekly_rules r JOIN d ON dayname(d.d) = r.event_day_of_week)
SELECT region_schema, ao_channel_id, event_day_of_week, event_time, missing_date FROM occ
WHERE NOT EXISTS (
  SELECT 1 FROM slots s WHERE s.ao_channel_id = occ.ao_channel_id AND s.event_date = occ.missing_date
    AND (CASE WHEN length(replace(s.event_time, ':', '')) < 4 THEN lpad(replace(s.event_time, ':', ''), 4, '0')
              ELSE replace(s.event_time, ':', '') END) = occ.nt)
