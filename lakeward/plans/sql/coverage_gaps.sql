-- Registered sources never scanned, and registered sources without catalog assets.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'sources'),
docs AS (SELECT account_id, endpoint, page_no, CAST(body AS JSON) AS doc FROM pages WHERE json_valid(body)),
arrays AS (
  SELECT account_id, endpoint, page_no,
         CASE WHEN json_type(doc, '$.value') = 'ARRAY' THEN json_extract(doc, '$.value')
              WHEN json_type(doc, '$.values') = 'ARRAY' THEN json_extract(doc, '$.values')
              WHEN json_type(doc) = 'ARRAY' THEN doc END AS items
  FROM docs
),
items AS (
  SELECT account_id, endpoint, page_no, CAST(p.pos AS INT) AS pos, json_extract(items, '$[' || p.pos || ']') AS item
  FROM arrays, range(CAST(json_array_length(items) AS BIGINT)) AS p(pos)
  WHERE items IS NOT NULL
),
s AS (SELECT DISTINCT account_id, json_extract_string(item, '$.name') AS source_name FROM items),
n AS (SELECT * FROM s WHERE source_name IS NOT NULL)
SELECT account_id, source_name, 'not_scanned' AS gap FROM n
WHERE NOT EXISTS (SELECT 1 FROM scan_runs r WHERE r.account_id = n.account_id AND r.source_name = n.source_name)
UNION ALL
SELECT account_id, source_name, 'not_curated' FROM n
WHERE NOT EXISTS (SELECT 1 FROM catalog_assets c WHERE c.account_id = n.account_id AND c.source_name = n.source_name)
