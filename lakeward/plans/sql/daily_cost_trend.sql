-- Daily catalog cost per account and currency, the ten latest days marked.
WITH l AS (
  SELECT DISTINCT * FROM billing_rows
  WHERE usage_date >= DATE '2024-12-02' AND usage_date < DATE '2025-01-01'
    AND contains(lower(resource_id), '/providers/governance.catalog/accounts/')
),
d AS (
  SELECT account_id, coalesce(currency, 'USD') AS currency, usage_date AS day, round(sum(cost), 2)::DECIMAL(18,2) AS cost
  FROM l GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY day DESC) <= 10 AS is_recent FROM d
