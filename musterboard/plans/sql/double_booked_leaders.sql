WITH s AS (
  SELECT DISTINCT *, CASE WHEN length(replace(event_time, ':', '')) < 4 THEN lpad(replace(event_time, ':', ''), 4, '0')
                          ELSE replace(event_time, ':', '') END AS nt
  FROM slots WHERE q_pax_id IS NOT NULL)
SELECT q_pax_id, event_date, nt AS event_time, count(*) AS n_slots, list_sort(list(DISTINCT ao_channel_id)) AS venue_ids
FROM s GROUP BY q_pax_id, event_date, nt HAVING count(DISTINCT ao_channel_id) >= 2
