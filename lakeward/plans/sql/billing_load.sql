-- Distinct export lines with a null currency read as USD.
SELECT account_id, subscription_id, resource_id, usage_date, billed_date, meter_category, meter_name, quantity, cost,
       coalesce(currency, 'USD') AS currency
FROM (SELECT DISTINCT * FROM billing_rows)
