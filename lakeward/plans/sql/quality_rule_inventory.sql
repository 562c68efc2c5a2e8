-- Data-quality rules per account by rule type (Unknown when absent) and by plan (Basic when absent),
-- with each plan's unit rate (0 for an unknown plan).
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'quality_rules'),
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
r AS (
  SELECT account_id, coalesce(json_extract_string(item, '$.ruleType'), 'Unknown') AS rule_type,
         coalesce(json_extract_string(item, '$.sku'), 'Basic') AS sku
  FROM items
)
SELECT account_id, 'rule_type' AS facet, rule_type AS value, CAST(count(*) AS BIGINT) AS count,
       CAST(NULL AS DECIMAL(18,4)) AS rate
FROM r GROUP BY account_id, rule_type
UNION ALL
SELECT account_id, 'sku', sku, CAST(count(*) AS BIGINT),
       CAST(CASE sku WHEN 'Basic' THEN 0.105 WHEN 'Standard' THEN 0.21 WHEN 'Advanced' THEN 0.63 ELSE 0 END AS DECIMAL(18,4))
FROM r GROUP BY account_id, sku
