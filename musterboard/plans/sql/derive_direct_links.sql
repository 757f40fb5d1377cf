SELECT region_schema, output_name, uploaded_at, permalink_public,
  CASE WHEN regexp_full_match(permalink_public, 'https://share\.chatfiles\.invalid/[^-/]+-[^-/]+-[^-/]+')
       THEN 'https://files.chatfiles.invalid/files-pri/'
            || regexp_extract(permalink_public, 'invalid/([^-/]+)-([^-/]+)-([^-/]+)$', 1) || '-'
            || regexp_extract(permalink_public, 'invalid/([^-/]+)-([^-/]+)-([^-/]+)$', 2) || '/' || output_name
            || '.png?pub_secret=' || regexp_extract(permalink_public, 'invalid/([^-/]+)-([^-/]+)-([^-/]+)$', 3) END AS direct_link,
  CASE WHEN coalesce(regexp_full_match(permalink_public, 'https://share\.chatfiles\.invalid/[^-/]+-[^-/]+-[^-/]+'), false)
       THEN NULL ELSE 'bad_permalink' END AS reason
FROM (SELECT DISTINCT * FROM grid_uploads)
