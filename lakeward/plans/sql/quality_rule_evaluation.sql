-- Billing-export quality rules: passed rows, ratio, threshold, severity, ok and the share of rules ok.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE meter_name IS NOT NULL) AS meter_ok,
         count(*) FILTER (WHERE coalesce(cost >= 0, true)) AS cost_ok,
         count(*) FILTER (WHERE coalesce(regexp_full_match(currency, '[A-Z]{3}'), true)) AS currency_ok,
         count(*) FILTER (WHERE coalesce(usage_date <= billed_date, true)) AS dates_ok
  FROM billing_rows
),
r AS (
  SELECT 'row_count' AS rule, CASE WHEN n >= 1 THEN 1 ELSE 0 END::BIGINT AS passed,
         CASE WHEN n >= 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS pass_ratio, 1.0::DOUBLE AS threshold, 'high' AS severity FROM s
  UNION ALL SELECT 'has_columns', 1, 1.0, 1.0, 'high' FROM s
  UNION ALL SELECT 'meter_not_null', meter_ok, meter_ok / n, 0.99, 'medium' FROM s
  UNION ALL SELECT 'cost_non_negative', cost_ok, cost_ok / n, 0.99, 'medium' FROM s
  UNION ALL SELECT 'currency_code', currency_ok, currency_ok / n, 0.95, 'low' FROM s
  UNION ALL SELECT 'usage_before_billing', dates_ok, dates_ok / n, 1.0, 'high' FROM s
)
SELECT rule, passed, pass_ratio, threshold, severity, pass_ratio >= threshold AS ok,
       avg(CASE WHEN pass_ratio >= threshold THEN 1.0 ELSE 0.0 END) OVER () AS score
FROM r
