WITH s AS (SELECT DISTINCT * FROM slots)
SELECT ao_channel_id, CAST(date_trunc('month', event_date) AS DATE) AS month_start, max(region_schema) AS region_schema,
       count(*) AS n_slots, count(q_pax_id) AS n_filled, CAST(count(q_pax_id) AS DOUBLE) / count(*) AS fill_rate
FROM s GROUP BY 1, 2
