-- Catalog cost per account, currency, category and meter over the 30 days before 2025-01-01.
WITH l AS (
  SELECT DISTINCT * FROM billing_rows
  WHERE usage_date >= DATE '2024-12-02' AND usage_date < DATE '2025-01-01'
    AND contains(lower(resource_id), '/providers/governance.catalog/accounts/')
),
m AS (
  SELECT account_id, coalesce(currency, 'USD') AS currency, meter_category AS category,
         coalesce(meter_name, 'Unknown') AS meter, round(sum(cost), 2)::DECIMAL(18,2) AS cost
  FROM l GROUP BY ALL
)
SELECT *, (sum(cost) OVER (PARTITION BY account_id, currency))::DECIMAL(18,2) AS total FROM m
