WITH s AS (
  SELECT DISTINCT ao_channel_id, event_date, event_time, event_day_of_week, dayname(event_date) AS actual_day,
    CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
         ELSE replace(event_time, ':', '') END AS nt
  FROM slots WHERE event_recurring),
r AS (
  SELECT ao_channel_id, event_day_of_week AS actual_day,
    CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
         ELSE replace(event_time, ':', '') END AS nt
  FROM weekly_rules)
SELECT ao_channel_id, event_date, event_time, event_day_of_week, actual_day
FROM s WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.ao_channel_id = s.ao_channel_id AND r.actual_day = s.actual_day AND r.nt = s.nt)
