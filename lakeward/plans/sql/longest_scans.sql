-- The five longest runs per account by duration, ties by run id.
WITH r AS (SELECT * FROM scan_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
p AS (
  SELECT *, CASE WHEN regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN
      try_strptime(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CASE WHEN regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END)
      - to_minutes(CASE WHEN regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0
                        ELSE (CASE WHEN left(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(start_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS start_ts,
         CASE WHEN regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d <> '' THEN
      try_strptime(regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).d || ' ' || regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).t, '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CASE WHEN regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).f, 2, 6), 6, '0') AS BIGINT) END)
      - to_minutes(CASE WHEN regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z IN ('', 'Z', 'z') THEN 0
                        ELSE (CASE WHEN left(regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr(regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2, 2) AS INT) * 60 + CAST(right(regexp_extract(end_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|z|[+-]\d{2}:?\d{2})?$', ['d', 't', 'f', 'z']).z, 2) AS INT)) END) END AS end_ts
  FROM r
),
d AS (
  SELECT *, CASE WHEN coalesce(start_time, '') = '' OR coalesce(end_time, '') = '' THEN 'missing'
                 WHEN start_ts IS NULL OR end_ts IS NULL THEN 'invalid' ELSE 'ok' END AS duration_state
  FROM p
),
x AS (SELECT *, CASE WHEN duration_state = 'ok' THEN epoch_us(end_ts) - epoch_us(start_ts) END AS duration_us FROM d)
SELECT account_id, rank::INT AS rank, run_id, source_name, scan_name, duration_us FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY duration_us DESC, run_id) AS rank
  FROM x WHERE duration_state = 'ok') WHERE rank <= 5
