-- Cost of each data-quality run (units times the plan rate, 4 places; unknown plans at the Basic rate)
-- and the account's total units and total cost (sum of run costs, 2 places).
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'profile_runs'),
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
  SELECT account_id, json_extract_string(item, '$.runId') AS run_id, json_extract_string(item, '$.sku') AS sku,
         TRY_CAST(json_extract_string(item, '$.unitsConsumed') AS DECIMAL(18,4)) AS units
  FROM items
),
one AS (
  SELECT account_id, run_id, sku, CAST(coalesce(units, 0) AS DECIMAL(18,4)) AS units FROM r WHERE run_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, run_id ORDER BY sku NULLS FIRST, units NULLS FIRST) = 1
),
c AS (
  SELECT *, CAST(CASE sku WHEN 'Standard' THEN 0.21 WHEN 'Advanced' THEN 0.63 ELSE 0.105 END AS DECIMAL(18,4)) AS rate
  FROM one
),
k AS (SELECT *, CAST(round(units * rate, 4) AS DECIMAL(18,4)) AS cost FROM c)
SELECT account_id, run_id, sku, units, rate, cost,
       CAST(sum(units) OVER (PARTITION BY account_id) AS DECIMAL(18,4)) AS total_units,
       CAST(round(sum(cost) OVER (PARTITION BY account_id), 2) AS DECIMAL(18,2)) AS total_cost
FROM k
