-- Supplied data-health summaries, one row per summary and dimension name (the last entry of a repeated
-- name wins); fields are read under properties when that is an object.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'health_summaries'),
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
b AS (
  SELECT account_id, page_no, pos AS item_pos,
         CASE WHEN json_type(item, '$.properties') = 'OBJECT' THEN json_extract(item, '$.properties') ELSE item END AS body
  FROM items
),
d AS (
  SELECT account_id, page_no, item_pos, k.i AS dpos,
         json_extract_string(body, '$.dimensions[' || k.i || '].name') AS dimension,
         TRY_CAST(json_extract_string(body, '$.dimensions[' || k.i || '].score') AS DOUBLE) AS score,
         TRY_CAST(json_extract_string(body, '$.dimensions[' || k.i || '].assetCount') AS BIGINT) AS asset_count,
         TRY_CAST(json_extract_string(body, '$.totalAssets') AS BIGINT) AS total_assets,
         TRY_CAST(json_extract_string(body, '$.averageScore') AS DOUBLE) AS average_score
  FROM b, range(CAST(CASE WHEN json_type(body, '$.dimensions') = 'ARRAY' THEN json_array_length(body, '$.dimensions') ELSE 0 END AS BIGINT)) AS k(i)
)
SELECT account_id, page_no, item_pos, dimension, score, asset_count, total_assets, average_score
FROM d WHERE dimension IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, page_no, item_pos, dimension ORDER BY dpos DESC) = 1
