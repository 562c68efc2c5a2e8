-- Monthly bills dealt to domains by their share of the account's distinct events; bills without use stay whole.
WITH bills AS (
  SELECT account_id, date_trunc('month', usage_date)::DATE AS month, coalesce(currency, 'USD') AS currency, sum(cost)::DOUBLE AS bill
  FROM (SELECT DISTINCT * FROM billing_rows) GROUP BY ALL
),
domains AS (SELECT DISTINCT guid, account_id, collection AS domain FROM catalog_assets),
use AS (
  SELECT account_id, date_trunc('month', creation_time AT TIME ZONE 'UTC')::DATE AS month, domain, count(DISTINCT record_id) AS events
  FROM audit_records JOIN domains ON item_id = guid GROUP BY ALL
),
shares AS (SELECT *, events / sum(events) OVER (PARTITION BY account_id, month) AS share FROM use)
SELECT month, account_id, currency, domain, coalesce(events, 0)::BIGINT AS events, coalesce(share, 1.0)::DOUBLE AS share,
       (coalesce(share, 1.0) * bill)::DOUBLE AS cost
FROM bills LEFT JOIN shares USING (account_id, month)
