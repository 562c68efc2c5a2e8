-- Role grants in effect per principal and collection, inherited down each account's collection tree; the
-- nearest holding collection, and whether a direct grant is also given by a strict ancestor.
WITH RECURSIVE pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'collections' OR endpoint = 'role_assignments'),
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
parent AS (
  SELECT account_id, json_extract_string(item, '$.name') AS collection,
         min(json_extract_string(item, '$.parentCollection.referenceName')) AS parent
  FROM items WHERE endpoint = 'collections' AND json_extract_string(item, '$.name') IS NOT NULL
  GROUP BY account_id, collection
),
grants AS (
  SELECT DISTINCT account_id, json_extract_string(item, '$.principalId') AS principal,
         json_extract_string(item, '$.collection') AS collection,
         lower(regexp_replace(json_extract_string(item, '$.role'), '^\s+|\s+$', '', 'g')) AS role
  FROM items WHERE endpoint = 'role_assignments'
),
g AS (SELECT * FROM grants WHERE principal IS NOT NULL AND collection IS NOT NULL AND role IS NOT NULL),
nodes AS (SELECT account_id, collection FROM parent UNION SELECT account_id, collection FROM g),
up(account_id, collection, ancestor, distance) USING KEY (account_id, collection, ancestor) AS (
  SELECT account_id, collection, collection, 0 FROM nodes
  UNION
  SELECT u.account_id, u.collection, p.parent, min(u.distance) + 1
  FROM up u JOIN parent p ON p.account_id = u.account_id AND p.collection = u.ancestor
  WHERE p.parent IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM recurring.up r WHERE r.account_id = u.account_id AND r.collection = u.collection
                                                    AND r.ancestor = p.parent)
  GROUP BY u.account_id, u.collection, p.parent
)
SELECT g.account_id, g.principal, up.collection, g.role,
       arg_min(up.ancestor, (up.distance, up.ancestor)) AS granted_at,
       bool_or(up.distance = 0) AND bool_or(up.distance > 0) AS redundant
FROM g JOIN up ON up.account_id = g.account_id AND up.ancestor = g.collection
GROUP BY g.account_id, g.principal, up.collection, g.role
