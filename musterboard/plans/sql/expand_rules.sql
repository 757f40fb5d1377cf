WITH d AS (SELECT CAST(x AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2027-03-04', INTERVAL 1 DAY) t(x)),
r AS (
  SELECT *, CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
                 ELSE replace(event_time, ':', '') END AS nt,
         upper(substr(trim(event_day_of_week), 1, 1)) || lower(substr(trim(event_day_of_week), 2)) AS wd
  FROM rule_requests)
SELECT r.seq, r.region_schema, r.ao_channel_id, d.d AS event_date, r.nt AS event_time, r.wd AS event_day_of_week,
       coalesce(r.event_type, 'Beatdown') AS event_type, true AS event_recurring
FROM r JOIN d ON dayname(d.d) = r.wd AND d.d >= r.start_date
WHERE regexp_full_match(r.nt, '([01][0-9]|2[0-3])[0-5][0-9]')
  AND r.wd IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
