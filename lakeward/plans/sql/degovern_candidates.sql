-- Governed assets that nobody used in the 30 days before 2025, neither directly nor through data derived from them.
WITH RECURSIVE pages AS (
  SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint IN ('data_products', 'glossary_terms')
),
docs AS (SELECT account_id, endpoint, page_no, CAST(body AS JSON) AS doc FROM pages WHERE json_valid(body)),
arrays AS (
  SELECT account_id, endpoint,
         CASE WHEN json_type(doc, '$.value') = 'ARRAY' THEN json_extract(doc, '$.value')
              WHEN json_type(doc, '$.values') = 'ARRAY' THEN json_extract(doc, '$.values')
              WHEN json_type(doc) = 'ARRAY' THEN doc END AS items
  FROM docs
),
items AS (SELECT account_id, endpoint, unnest(CAST(items AS JSON[])) AS item FROM arrays WHERE items IS NOT NULL),
governed AS (
  SELECT DISTINCT account_id, asset_id FROM (
    SELECT account_id, unnest(json_extract_string(item, '$.assetIds[*]')) AS asset_id FROM items WHERE endpoint = 'data_products'
    UNION ALL
    SELECT account_id, unnest(json_extract_string(item, '$.assignedEntities[*].guid')) FROM items WHERE endpoint = 'glossary_terms'
  ) WHERE asset_id IS NOT NULL
),
uses AS (
  SELECT item_id, max(creation_time) AS last_used FROM audit_records
  WHERE result_status = 'Succeeded' AND creation_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY item_id
),
needed(asset_id) AS (
  SELECT item_id FROM uses WHERE item_id IS NOT NULL AND last_used >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
  UNION
  SELECT src_guid FROM needed JOIN lineage_edges ON dst_guid = asset_id
)
SELECT account_id, asset_id, last_used,
       CAST(round(count(*) OVER (PARTITION BY account_id) * 0.0165::DECIMAL(10, 4) * 30, 2) AS DECIMAL(18, 2)) AS account_saving
FROM governed g LEFT JOIN uses ON item_id = asset_id
WHERE NOT EXISTS (SELECT 1 FROM needed n WHERE n.asset_id = g.asset_id)
