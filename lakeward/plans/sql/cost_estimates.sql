-- Five monthly cost lines per account: capacity above one unit, governed assets, data-quality runs,
-- and scans and custom rules at no charge.
WITH cap AS (
  WITH p AS (
    SELECT DISTINCT * FROM capacity_metrics
    WHERE metric = 'DataMapCapacityUnits'
      AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  ),
  d AS (SELECT account_id, (ts AT TIME ZONE 'UTC')::DATE AS day, avg(average) AS average, max(maximum) AS maximum FROM p GROUP BY ALL),
  s AS (SELECT account_id, count(*) AS days, avg(coalesce(average, 0)) AS mean, max(maximum) AS peak FROM d GROUP BY ALL)
  SELECT a.account_id, coalesce(s.days, 0)::BIGINT AS days,
         round(coalesce(s.mean, 0), 2)::DECIMAL(18,2) AS average_cu,
         coalesce(s.peak, 0)::DOUBLE AS max_cu,
         coalesce(s.peak, 0) > 1 AS above_baseline
  FROM catalog_accounts a LEFT JOIN s USING (account_id)
),
gov AS (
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
),
runs AS (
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
),
rules AS (
  WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'rulesets' OR endpoint = 'custom_rules'),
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
  rs AS (
    SELECT account_id,
           count(*) FILTER (WHERE json_extract_string(item, '$.scanRulesetType') = 'System') AS system_rulesets,
           count(*) FILTER (WHERE json_extract_string(item, '$.scanRulesetType') = 'Custom') AS custom_rulesets,
           sum(CASE WHEN json_extract_string(item, '$.scanRulesetType') = 'System'
                     AND json_type(item, '$.properties.ruleNames') = 'ARRAY'
                    THEN json_array_length(item, '$.properties.ruleNames') ELSE 0 END) AS builtin_rules
    FROM items WHERE endpoint = 'rulesets' GROUP BY account_id
  ),
  cr AS (SELECT account_id, count(*) AS custom_rules FROM items WHERE endpoint = 'custom_rules' GROUP BY account_id)
  SELECT a.account_id, CAST(coalesce(system_rulesets, 0) AS BIGINT) AS system_rulesets,
         CAST(coalesce(custom_rulesets, 0) AS BIGINT) AS custom_rulesets,
         CAST(coalesce(builtin_rules, 0) AS BIGINT) AS builtin_rules, CAST(coalesce(custom_rules, 0) AS BIGINT) AS custom_rules
  FROM catalog_accounts a LEFT JOIN rs USING (account_id) LEFT JOIN cr USING (account_id)
),
dq AS (SELECT account_id, count(*) AS n, max(total_cost) AS cost FROM runs GROUP BY account_id),
sc AS (SELECT account_id, count(DISTINCT run_id) AS n FROM scan_runs GROUP BY account_id),
est AS (
  SELECT a.account_id, 1 AS ordinal, 'capacity' AS line,
         CAST(greatest(coalesce(cap.average_cu, 0) - 1, 0) AS DECIMAL(18,4)) AS quantity,
         CAST(round(greatest(coalesce(cap.average_cu, 0) - 1, 0) * 300, 2) AS DECIMAL(18,2)) AS cost
  FROM catalog_accounts a LEFT JOIN cap USING (account_id)
  UNION ALL
  SELECT a.account_id, 2, 'governed_assets', CAST(coalesce(gov.estimated, 0) AS DECIMAL(18,4)),
         CAST(coalesce(gov.monthly_cost, 0) AS DECIMAL(18,2))
  FROM catalog_accounts a LEFT JOIN gov USING (account_id)
  UNION ALL
  SELECT a.account_id, 3, 'data_quality', CAST(coalesce(dq.n, 0) AS DECIMAL(18,4)), CAST(coalesce(dq.cost, 0) AS DECIMAL(18,2))
  FROM catalog_accounts a LEFT JOIN dq USING (account_id)
  UNION ALL
  SELECT a.account_id, 4, 'scans', CAST(coalesce(sc.n, 0) AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,2))
  FROM catalog_accounts a LEFT JOIN sc USING (account_id)
  UNION ALL
  SELECT a.account_id, 5, 'rules', CAST(coalesce(rules.custom_rules, 0) AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,2))
  FROM catalog_accounts a LEFT JOIN rules USING (account_id)
)
SELECT account_id, CAST(ordinal AS INT) AS ordinal, line, quantity, cost FROM est
