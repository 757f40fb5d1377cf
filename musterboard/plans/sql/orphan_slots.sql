WITH s AS (SELECT DISTINCT * FROM slots WHERE ao_channel_id NOT IN (SELECT ao_channel_id FROM venues))
SELECT ao_channel_id, max(region_schema) AS region_schema, count(*) AS n_slots, count(q_pax_id) AS n_led,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM s GROUP BY 1
