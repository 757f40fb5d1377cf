SELECT ao_channel_id, region_schema, ao_display_name, ao_location_subtitle,
       CAST(row_number() OVER (PARTITION BY region_schema ORDER BY ao_display_name COLLATE "binary", ao_channel_id) AS INTEGER) AS sort_position
FROM venues
