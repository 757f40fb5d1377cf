WITH clicks AS (SELECT region_schema, user_id, count(DISTINCT seq) AS est_clicks FROM interactions GROUP BY ALL),
shares AS (SELECT *, est_clicks / sum(est_clicks) OVER (PARTITION BY region_schema) AS share FROM clicks)
SELECT region_schema, user_id, est_clicks, share FROM shares WHERE share >= 0.05
