-- Storage in GiB on each account's latest day with data.
WITH p AS (
  SELECT DISTINCT * FROM capacity_metrics
  WHERE metric = 'DataMapStorageSize'
    AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
d AS (SELECT account_id, (ts AT TIME ZONE 'UTC')::DATE AS day, avg(average) AS average FROM p GROUP BY ALL),
l AS (SELECT account_id, max(day) AS last_day, arg_max(average, day) AS last_average FROM d GROUP BY ALL)
SELECT a.account_id, l.last_day,
       round(coalesce(l.last_average / 1073741824.0, 0), 2)::DECIMAL(18,2) AS storage_gb,
       round(coalesce(l.last_average / 1073741824.0, 0), 2) > 10 AS above_baseline
FROM catalog_accounts a LEFT JOIN l USING (account_id)
