-- Data files of scanned types changed since 2024-12-01 UTC, outside log folders.
SELECT lakehouse_id, path, content_length, last_modified, 'modified' AS change
FROM lake_files
WHERE coalesce(lower(is_directory) <> 'true', true)
  AND regexp_matches(lower(path), '\.(parquet|json|csv)$')
  AND NOT regexp_matches(path, '(^|/)_delta_log/')
  AND last_modified >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY lakehouse_id, path) = 1
