-- Days whose capacity-unit peak is strictly above one.
WITH p AS (
  SELECT DISTINCT * FROM capacity_metrics
  WHERE metric = 'DataMapCapacityUnits'
    AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT account_id, (ts AT TIME ZONE 'UTC')::DATE AS day, max(maximum) AS maximum
FROM p GROUP BY ALL HAVING max(maximum) > 1
