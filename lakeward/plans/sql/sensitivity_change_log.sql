-- Versions at which a table's sensitivity level was set, changed or removed.
WITH meta AS (
  SELECT lakehouse_id, table_path, version, commit_ts, action_json -> 'metaData' -> 'configuration' AS conf
  FROM table_commits
  WHERE json_valid(action_json) AND json_type(action_json -> 'metaData') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lakehouse_id, table_path, version ORDER BY action_json) = 1
),
l AS (
  SELECT *, lower(regexp_replace(
           CASE WHEN coalesce(conf ->> 'data-sensitivity', '') <> '' THEN conf ->> 'data-sensitivity'
                ELSE conf ->> 'data_sensitivity' END, '^\s+|\s+$', '', 'g')) AS level
  FROM meta
),
p AS (SELECT *, lag(level) OVER (PARTITION BY lakehouse_id, table_path ORDER BY version) AS old_level FROM l)
SELECT lakehouse_id, table_path, version, commit_ts, old_level, level AS new_level,
       CASE WHEN old_level IS NULL THEN 'set' WHEN level IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM p WHERE level IS DISTINCT FROM old_level
