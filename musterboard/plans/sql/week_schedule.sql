SELECT DISTINCT s.region_schema,
       CASE WHEN s.event_date <= DATE '2026-03-08' THEN 'current_week_weinke' ELSE 'next_week_weinke' END AS output_name,
       s.ao_channel_id, s.event_date, s.event_time, s.event_day_of_week, s.event_type, s.event_special,
       s.event_recurring, s.q_pax_id, s.q_pax_name, v.ao_display_name, v.ao_location_subtitle
FROM slots s LEFT JOIN venues v USING (ao_channel_id)
WHERE s.event_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
