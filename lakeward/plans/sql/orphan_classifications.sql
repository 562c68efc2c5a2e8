-- Classification pairs pointing to no catalog guid or id, with their row counts.
SELECT asset_id, classification, count(*)::BIGINT AS rows
FROM asset_classifications
WHERE asset_id NOT IN (SELECT guid FROM catalog_assets)
  AND asset_id NOT IN (SELECT id FROM catalog_assets WHERE id IS NOT NULL)
GROUP BY asset_id, classification
