-- Registered sources whose last successful scan started over 30 days before 2025-01-01, or never.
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
src AS (SELECT DISTINCT account_id, json_extract_string(item, '$.name') AS source_name FROM items WHERE json_extract_string(item, '$.name') IS NOT NULL),
runs AS (
  SELECT account_id, source_name, status, CASE WHEN regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN try_strptime(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END) - to_minutes(CASE WHEN regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS start_ts
  FROM (SELECT * FROM scan_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
),
last AS (
  SELECT account_id, source_name, max(start_ts) AS last_success FROM runs
  WHERE lower(status) = 'succeeded' AND start_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY account_id, source_name
)
SELECT s.account_id, s.source_name, l.last_success,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(l.last_success)) / 86400000000) AS INT) AS days_since
FROM src s LEFT JOIN last l USING (account_id, source_name)
WHERE l.last_success IS NULL OR l.last_success < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
