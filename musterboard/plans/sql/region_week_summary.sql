WITH s AS (SELECT DISTINCT * FROM slots)
SELECT region_schema, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
       count(*) AS n_slots, count(*) FILTER (WHERE q_pax_id IS NULL) AS n_open,
       count(DISTINCT q_pax_id) AS n_leaders,
       CAST(count(q_pax_id) AS DOUBLE) / count(*) AS fill_rate
FROM s GROUP BY 1, 2
