-- Governed assets per account: product assets plus term assignments minus half the smaller (the overlap
-- guess), priced per day and per 30-day month, beside the exact count of distinct member ids.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'data_products' OR endpoint = 'glossary_terms'),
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
  SELECT account_id, sum(coalesce(TRY_CAST(json_extract_string(item, '$.assetCount') AS BIGINT),
                                  TRY_CAST(json_extract_string(item, '$.properties.assetCount') AS BIGINT), 0)) AS p
  FROM items WHERE endpoint = 'data_products' GROUP BY account_id
),
g AS (
  SELECT account_id, sum(CASE WHEN json_type(item, '$.assignedEntities') = 'ARRAY'
                              THEN json_array_length(item, '$.assignedEntities') ELSE 0 END) AS g
  FROM items WHERE endpoint = 'glossary_terms' GROUP BY account_id
),
ids AS (
  SELECT account_id, json_extract_string(item, '$.assetIds[' || k.i || ']') AS id
  FROM items, range(CAST(CASE WHEN json_type(item, '$.assetIds') = 'ARRAY' THEN json_array_length(item, '$.assetIds') ELSE 0 END AS BIGINT)) AS k(i)
  WHERE endpoint = 'data_products'
  UNION ALL
  SELECT account_id, json_extract_string(item, '$.assignedEntities[' || k.i || '].guid')
  FROM items, range(CAST(CASE WHEN json_type(item, '$.assignedEntities') = 'ARRAY' THEN json_array_length(item, '$.assignedEntities') ELSE 0 END AS BIGINT)) AS k(i)
  WHERE endpoint = 'glossary_terms'
),
x AS (SELECT account_id, count(DISTINCT id) AS exact FROM ids GROUP BY account_id),
e AS (
  SELECT a.account_id, CAST(coalesce(p.p, 0) AS BIGINT) AS product_assets, CAST(coalesce(g.g, 0) AS BIGINT) AS term_assignments,
         CAST(coalesce(x.exact, 0) AS BIGINT) AS exact
  FROM catalog_accounts a LEFT JOIN p USING (account_id) LEFT JOIN g USING (account_id) LEFT JOIN x USING (account_id)
),
f AS (
  SELECT *, CAST(product_assets + term_assignments - floor(least(product_assets, term_assignments) / 2) AS BIGINT) AS estimated
  FROM e
)
SELECT account_id, product_assets, term_assignments, estimated, exact,
       CAST(round(CAST(estimated AS DECIMAL(18,0)) * 0.0165, 2) AS DECIMAL(18,2)) AS daily_cost,
       CAST(round(CAST(estimated AS DECIMAL(18,0)) * 0.0165 * 30, 2) AS DECIMAL(18,2)) AS monthly_cost
FROM f
