WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn FROM members),
agg AS (SELECT user_id, count(*) AS n_fetches, max(fetched_at) AS last_fetched_at FROM members GROUP BY 1)
SELECT l.user_id, coalesce(nullif(l.display_name, ''), nullif(l.real_name, '')) AS member_name,
       l.is_admin, l.is_site_lead, coalesce(l.is_admin, false) OR coalesce(l.is_site_lead, false) AS can_manage,
       a.n_fetches
FROM latest l JOIN agg a USING (user_id) WHERE l.rn = 1
