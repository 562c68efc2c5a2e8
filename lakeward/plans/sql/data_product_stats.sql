-- Data products per account ranked by asset count (then id), with the account's product count and assets.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'data_products'),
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
p AS (
  SELECT account_id, json_extract_string(item, '$.id') AS product_id, json_extract_string(item, '$.name') AS name,
         coalesce(TRY_CAST(json_extract_string(item, '$.assetCount') AS BIGINT),
                  TRY_CAST(json_extract_string(item, '$.properties.assetCount') AS BIGINT), 0) AS asset_count,
         coalesce(nullif(json_extract_string(item, '$.status'), ''),
                  nullif(json_extract_string(item, '$.properties.status'), ''), 'Unknown') AS status
  FROM items
),
one AS (
  SELECT * FROM p WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, product_id
                             ORDER BY name NULLS FIRST, asset_count NULLS FIRST, status NULLS FIRST) = 1
)
SELECT account_id, product_id, name, asset_count, status,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY asset_count DESC, product_id) AS INT) AS rank,
       CAST(count(*) OVER (PARTITION BY account_id) AS BIGINT) AS products,
       CAST(sum(asset_count) OVER (PARTITION BY account_id) AS BIGINT) AS total_assets
FROM one
