WITH s AS (
  SELECT DISTINCT * FROM slots WHERE q_pax_id IS NOT NULL AND event_date > DATE '2026-03-04'),
r AS (
  SELECT q_pax_id, ao_channel_id, region_schema, event_date, event_time,
         row_number() OVER (PARTITION BY q_pax_id ORDER BY event_date,
           CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
                ELSE replace(event_time, ':', '') END, ao_channel_id, event_time) AS slot_rank
  FROM s)
SELECT r.q_pax_id, CAST(r.slot_rank AS INTEGER) AS slot_rank, r.ao_channel_id, r.region_schema, r.event_date,
       r.event_time, v.ao_display_name
FROM r LEFT JOIN venues v USING (ao_channel_id)
WHERE r.slot_rank <= 5
