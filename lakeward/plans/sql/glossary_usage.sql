-- Assignments per glossary term, with the account's terms in use and total assignments.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'glossary_terms'),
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
t AS (
  SELECT account_id, json_extract_string(item, '$.guid') AS term_guid, json_extract_string(item, '$.name') AS name,
         CASE WHEN json_type(item, '$.assignedEntities') = 'ARRAY' THEN json_array_length(item, '$.assignedEntities')
              ELSE 0 END AS assignments
  FROM items
),
per_term AS (
  SELECT account_id, term_guid, min(name) AS name, CAST(max(assignments) AS BIGINT) AS assignments
  FROM t WHERE term_guid IS NOT NULL GROUP BY account_id, term_guid
)
SELECT account_id, term_guid, name, assignments,
       CAST(count(*) FILTER (WHERE assignments > 0) OVER (PARTITION BY account_id) AS BIGINT) AS terms_in_use,
       CAST(sum(assignments) OVER (PARTITION BY account_id) AS BIGINT) AS total_assignments
FROM per_term
