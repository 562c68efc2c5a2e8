-- Current asset table: one row per guid, asset_id is id or else guid.
SELECT guid, coalesce(id, guid) AS asset_id, account_id, name, qualified_name, object_type, source_type, source_name,
       created_at
FROM catalog_assets
QUALIFY row_number() OVER (PARTITION BY guid) = 1
