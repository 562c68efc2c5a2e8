-- Outcome of each workspace access request (latest copy by page, then position): rejected, held or granted.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'access_requests'),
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
latest AS (
  SELECT account_id, json_extract_string(item, '$.requestId') AS request_id, item
  FROM items
  QUALIFY row_number() OVER (PARTITION BY account_id, json_extract_string(item, '$.requestId')
                             ORDER BY page_no DESC, pos DESC) = 1
),
r AS (
  SELECT *, nullif(regexp_replace(json_extract_string(item, '$.requestedRole'), '^\s+|\s+$', '', 'g'), '') AS raw
  FROM latest
),
s AS (
  SELECT *, CASE WHEN raw IS NULL THEN 'Viewer'
                 WHEN lower(raw) = 'admin' THEN 'Admin' WHEN lower(raw) = 'contributor' THEN 'Contributor'
                 WHEN lower(raw) = 'member' THEN 'Member' WHEN lower(raw) = 'viewer' THEN 'Viewer' ELSE raw END AS role
  FROM r
)
SELECT account_id, request_id, role,
       CASE WHEN coalesce(json_extract_string(item, '$.requestId'), '') = ''
              OR coalesce(json_extract_string(item, '$.workflowRunId'), '') = ''
              OR coalesce(json_extract_string(item, '$.taskId'), '') = ''
              OR coalesce(json_extract_string(item, '$.requestorObjectId'), '') = ''
              OR coalesce(json_extract_string(item, '$.requestorEmail'), '') = ''
              OR coalesce(json_extract_string(item, '$.targetWorkspaceId'), '') = ''
              OR role NOT IN ('Admin', 'Contributor', 'Member', 'Viewer') THEN 'rejected'
            WHEN role IN ('Admin', 'Contributor', 'Member') AND coalesce(json_extract_string(item, '$.approvedAt'), '') = ''
              THEN 'held'
            ELSE 'granted' END AS outcome
FROM s
