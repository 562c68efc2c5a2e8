-- Per account: system and custom rule sets, built-in rules summed over system sets, and custom rules.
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
