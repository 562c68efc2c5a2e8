-- One row per run whose source and scan definition are both exported, with the definition's scan type
-- and rule set and the run's parsed times.
WITH pages AS (SELECT DISTINCT account_id, endpoint, page_no, body FROM api_exports WHERE endpoint = 'sources' OR endpoint = 'scans'),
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
src AS (
  SELECT account_id, json_extract_string(item, '$.name') AS source_name, min(json_extract_string(item, '$.kind')) AS source_kind
  FROM items WHERE endpoint = 'sources' AND json_extract_string(item, '$.name') IS NOT NULL
  GROUP BY account_id, source_name
),
defs AS (
  SELECT account_id, json_extract_string(item, '$.dataSourceName') AS source_name, json_extract_string(item, '$.name') AS scan_name,
         coalesce(nullif(json_extract_string(item, '$.properties.scanLevelType'), ''), 'Unknown') AS scan_type,
         json_extract_string(item, '$.properties.scanRulesetName') AS ruleset_name
  FROM items WHERE endpoint = 'scans'
  QUALIFY row_number() OVER (PARTITION BY account_id, source_name, scan_name
                             ORDER BY scan_type NULLS FIRST, ruleset_name NULLS FIRST) = 1
),
r AS (SELECT * FROM scan_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT r.run_id, r.account_id, r.source_name, s.source_kind, r.scan_name, d.scan_type, d.ruleset_name, r.status,
       CASE WHEN regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN try_strptime(regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END) - to_minutes(CASE WHEN regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left(regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(r.start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS start_time,
       CASE WHEN regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN try_strptime(regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S') + to_microseconds(CASE WHEN regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END) - to_minutes(CASE WHEN regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left(regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(r.end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS end_time
FROM r JOIN src s ON s.account_id = r.account_id AND s.source_name = r.source_name
JOIN defs d ON d.account_id = r.account_id AND d.source_name = r.source_name AND d.scan_name = r.scan_name
