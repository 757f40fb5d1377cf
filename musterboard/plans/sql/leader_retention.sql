WITH led AS (SELECT DISTINCT region_schema, q_pax_id, date_trunc('month', event_date)::DATE AS month FROM slots WHERE q_pax_id IS NOT NULL AND event_date <= DATE '2026-03-04'),
members_of AS (SELECT *, min(month) OVER (PARTITION BY region_schema, q_pax_id) AS cohort_month FROM led),
grid AS (
  SELECT region_schema, cohort_month, count(DISTINCT q_pax_id) AS cohort_size, unnest(range(date_diff('month', cohort_month, DATE '2026-03-01') + 1)) AS month_offset
  FROM members_of GROUP BY region_schema, cohort_month)
SELECT g.region_schema, g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size, count(m.q_pax_id) AS n_active, count(m.q_pax_id) / g.cohort_size AS retention
FROM grid g LEFT JOIN members_of m ON m.region_schema = g.region_schema AND m.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, m.month) = g.month_offset
GROUP BY g.region_schema, g.cohort_month, g.month_offset, g.cohort_size
