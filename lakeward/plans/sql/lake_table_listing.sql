-- Directories directly under Tables/ of each lakehouse.
SELECT account_id, lakehouse_id, table_name
FROM (
  SELECT account_id, lakehouse_id, regexp_extract(path, '^Tables/([^/]+)$', 1) AS table_name,
         row_number() OVER (PARTITION BY lakehouse_id, path ORDER BY account_id) AS n
  FROM lake_files
  WHERE lower(is_directory) = 'true' AND regexp_matches(path, '^Tables/[^/]+$')
)
WHERE n = 1
