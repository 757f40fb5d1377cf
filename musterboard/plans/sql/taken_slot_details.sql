SELECT DISTINCT ao_channel_id, ao_display_name, event_date, event_time, q_pax_id, q_pax_name,
       CASE WHEN event_special IN ('The Forge', 'First Lead', 'Anniversary', 'Birthday Lead', 'Site Launch') THEN event_special ELSE 'None' END AS special_choice
FROM slots JOIN venues USING (ao_channel_id)
WHERE q_pax_id IS NOT NULL AND event_date > DATE '2026-03-04' AND event_date <= DATE '2026-03-04' + 84
