-- The ten newest data-quality runs per account by start time (missing last, then run id), with the count
-- of runs not shown.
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
  SELECT account_id, json_extract_string(item, '$.runId') AS run_id, json_extract_string(item, '$.status') AS status,
         json_extract_string(item, '$.sku') AS sku, CASE WHEN regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN try_strptime(regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END) - to_minutes(CASE WHEN regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left(regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(json_extract_string(item, '$.startTime'), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS start_time
  FROM items
),
one AS (
  SELECT * FROM r WHERE run_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, run_id ORDER BY status NULLS FIRST, sku NULLS FIRST, start_time NULLS FIRST) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY start_time DESC NULLS LAST, run_id) AS rank,
         count(*) OVER (PARTITION BY account_id) AS n
  FROM one
)
SELECT account_id, CAST(rank AS INT) AS rank, run_id, status, sku, start_time, CAST(greatest(n - least(n, 10), 0) AS BIGINT) AS remaining
FROM ranked WHERE rank <= 10
