-- Registered scan sources per account with kind and times, and the account's number of sources.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'sources'),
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
s AS (
  SELECT account_id, json_extract_string(item, '$.name') AS name, json_extract_string(item, '$.kind') AS kind,
         CASE WHEN regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN try_strptime(regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END) - to_minutes(CASE WHEN regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left(regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(json_extract_string(item, '$.properties.createdAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS created_at,
         CASE WHEN regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN try_strptime(regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END) - to_minutes(CASE WHEN regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left(regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(json_extract_string(item, '$.properties.lastModifiedAt'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS modified_at
  FROM items
),
one AS (
  SELECT * FROM s WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, name ORDER BY kind NULLS FIRST, created_at NULLS FIRST, modified_at NULLS FIRST) = 1
)
SELECT account_id, name, kind, created_at, modified_at, CAST(count(*) OVER (PARTITION BY account_id) AS BIGINT) AS total FROM one
