-- Policies per account and type (top level, else under properties, else Unknown), plus a total row.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'policies'),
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
  SELECT account_id,
         coalesce(nullif(json_extract_string(item, '$.policyType'), ''),
                  nullif(json_extract_string(item, '$.properties.policyType'), ''), 'Unknown') AS policy_type
  FROM items
)
SELECT account_id, policy_type, CAST(count(*) AS BIGINT) AS count FROM p GROUP BY account_id, policy_type
UNION ALL
SELECT account_id, NULL, CAST(count(*) AS BIGINT) FROM p GROUP BY account_id
