-- Daily mean and peak of each metric per account over the 30 days before 2025-01-01 UTC.
WITH p AS (
  SELECT DISTINCT * FROM capacity_metrics
  WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT account_id, metric, (ts AT TIME ZONE 'UTC')::DATE AS day, avg(average) AS average, max(maximum) AS maximum,
       count(*)::BIGINT AS points
FROM p GROUP BY ALL
