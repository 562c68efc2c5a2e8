-- Monthly successful use, per user, of highly confidential assets and of what derives from those whose label propagates.
WITH RECURSIVE labelled AS (
  SELECT asset_id, bool_or(propagate) AS propagates FROM asset_classifications
  WHERE classification = 'Sensitivity.HighlyConfidential' GROUP BY asset_id
),
reached(asset_id) AS (
  SELECT asset_id FROM labelled WHERE propagates
  UNION
  SELECT dst_guid FROM reached JOIN lineage_edges ON src_guid = asset_id
),
sensitive AS (
  SELECT asset_id, asset_id NOT IN (SELECT asset_id FROM labelled) AS derived
  FROM (SELECT asset_id FROM labelled UNION SELECT asset_id FROM reached)
)
SELECT date_trunc('month', creation_time AT TIME ZONE 'UTC')::DATE AS month, user_id,
       count(DISTINCT record_id)::BIGINT AS events, count(DISTINCT item_id)::BIGINT AS items,
       count(DISTINCT item_id) FILTER (WHERE derived)::BIGINT AS derived_items,
       count(DISTINCT record_id) FILTER (WHERE operation IN ('ExportReport', 'ExportArtifact', 'DownloadFile'))::BIGINT AS exports,
       max(creation_time) AS last_access
FROM audit_records JOIN sensitive ON item_id = asset_id
WHERE result_status = 'Succeeded' GROUP BY ALL
