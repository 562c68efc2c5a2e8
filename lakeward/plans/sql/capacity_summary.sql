-- Mean daily capacity units (null days as 0), peak and baseline flag per account.
WITH p AS (
  SELECT DISTINCT * FROM capacity_metrics
  WHERE metric = 'DataMapCapacityUnits'
    AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
d AS (SELECT account_id, (ts AT TIME ZONE 'UTC')::DATE AS day, avg(average) AS average, max(maximum) AS maximum FROM p GROUP BY ALL),
s AS (SELECT account_id, count(*) AS days, avg(coalesce(average, 0)) AS mean, max(maximum) AS peak FROM d GROUP BY ALL)
SELECT a.account_id, coalesce(s.days, 0)::BIGINT AS days,
       round(coalesce(s.mean, 0), 2)::DECIMAL(18,2) AS average_cu,
       coalesce(s.peak, 0)::DOUBLE AS max_cu,
       coalesce(s.peak, 0) > 1 AS above_baseline
FROM catalog_accounts a LEFT JOIN s USING (account_id)
