SELECT region_schema, current_week_weinke, next_week_weinke
FROM (SELECT region_schema FROM venues UNION SELECT region_schema FROM grid_links) LEFT JOIN grid_links USING (region_schema)
