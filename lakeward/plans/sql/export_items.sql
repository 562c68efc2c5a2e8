-- Items of every distinct readable exported page, with their place in the page, as JSON text.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports),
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
)
SELECT account_id, endpoint, page_no, pos, CAST(item AS VARCHAR) AS item FROM items
