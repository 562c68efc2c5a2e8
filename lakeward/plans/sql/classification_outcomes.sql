-- Labelling outcome and reason of every listed table.
WITH t AS (
  SELECT account_id, lakehouse_id, regexp_extract(path, '^Tables/([^/]+)$', 1) AS table_name
  FROM lake_files
  WHERE lower(is_directory) = 'true' AND regexp_matches(path, '^Tables/[^/]+$')
  QUALIFY row_number() OVER (PARTITION BY lakehouse_id, path ORDER BY account_id) = 1
),
meta AS (
  SELECT lakehouse_id, table_path, version, action_json
  FROM table_commits
  WHERE json_valid(action_json) AND json_type(action_json -> 'metaData') IS NOT NULL
),
cur AS (
  SELECT lakehouse_id, table_path AS table_name, action_json -> 'metaData' -> 'configuration' AS conf
  FROM meta QUALIFY row_number() OVER (PARTITION BY lakehouse_id, table_path ORDER BY version DESC, action_json) = 1
),
h AS (
  SELECT t.account_id, t.lakehouse_id, t.table_name,
         CASE WHEN coalesce(cur.conf ->> 'data-sensitivity', '') <> '' THEN cur.conf ->> 'data-sensitivity'
              ELSE cur.conf ->> 'data_sensitivity' END AS sensitivity
  FROM t LEFT JOIN cur USING (lakehouse_id, table_name)
),
lm AS (
  SELECT *, CASE lower(regexp_replace(sensitivity, '^\s+|\s+$', '', 'g'))
              WHEN 'public' THEN 'Sensitivity.Public' WHEN 'general' THEN 'Sensitivity.General'
              WHEN 'confidential' THEN 'Sensitivity.Confidential'
              WHEN 'highly confidential' THEN 'Sensitivity.HighlyConfidential' END AS label
  FROM h
),
cands AS (
  SELECT account_id, guid, coalesce(id, guid) AS asset_id, lower(name) AS lname, qualified_name
  FROM catalog_assets WHERE object_type = 'Tables' AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY guid) = 1
),
em AS (
  SELECT t.account_id, t.lakehouse_id, t.table_name,
         min(c.asset_id) FILTER (WHERE contains(c.qualified_name, t.lakehouse_id)) AS here,
         min(c.asset_id) AS anyone, count(DISTINCT c.guid) AS candidates
  FROM t LEFT JOIN cands c ON c.account_id = t.account_id AND c.lname = lower(t.table_name)
  GROUP BY ALL
),
m AS (
  SELECT account_id, lakehouse_id, table_name, coalesce(here, anyone) AS asset_id,
         CASE WHEN here IS NOT NULL THEN 'same_lakehouse' WHEN anyone IS NOT NULL THEN 'other_lakehouse' ELSE 'none' END AS match_kind,
         candidates::BIGINT AS candidates
  FROM em
),
o AS (
  SELECT lm.account_id, lm.lakehouse_id, lm.table_name, lm.sensitivity, lm.label, m.asset_id, m.match_kind,
         CASE WHEN lm.label IS NULL THEN 'skipped_no_property' WHEN m.match_kind = 'none' THEN 'skipped_no_entity'
              ELSE 'classified' END AS outcome,
         CASE WHEN lm.label IS NULL AND lm.sensitivity IS NULL THEN 'no_property' WHEN lm.label IS NULL THEN 'unknown_level'
              WHEN m.match_kind = 'none' THEN 'no_entity' WHEN m.match_kind = 'same_lakehouse' THEN 'matched_here'
              ELSE 'matched_elsewhere' END AS reason
  FROM lm JOIN m USING (lakehouse_id, table_name)
)
SELECT account_id, lakehouse_id, table_name, label, outcome, reason FROM o
