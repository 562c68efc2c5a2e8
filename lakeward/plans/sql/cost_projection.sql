-- Mean and peak daily cost and the 30-day projection; zeros in USD for accounts without days.
WITH l AS (
  SELECT DISTINCT * FROM billing_rows
  WHERE usage_date >= DATE '2024-12-02' AND usage_date < DATE '2025-01-01'
    AND contains(lower(resource_id), '/providers/governance.catalog/accounts/')
),
d AS (
  SELECT account_id, coalesce(currency, 'USD') AS currency, usage_date AS day, round(sum(cost), 2)::DECIMAL(18,2) AS cost
  FROM l GROUP BY ALL
),
p AS (
  SELECT account_id, currency, count(*)::BIGINT AS days, round(avg(cost), 2)::DECIMAL(18,2) AS average,
         max(cost)::DECIMAL(18,2) AS maximum
  FROM d GROUP BY ALL
)
SELECT account_id, currency, days, average, maximum, (average * 30)::DECIMAL(18,2) AS projected FROM p
UNION ALL
SELECT account_id, 'USD', 0, 0, 0, 0 FROM catalog_accounts WHERE account_id NOT IN (SELECT account_id FROM p)
