SELECT DISTINCT s.region_schema, ao_channel_id, ao_display_name, event_date, event_time, CAST(event_date - DATE '2026-03-04' AS INTEGER) AS days_until
FROM slots s JOIN venues USING (ao_channel_id)
WHERE q_pax_id IS NULL AND event_date > DATE '2026-03-04' AND event_date <= DATE '2026-03-11'
