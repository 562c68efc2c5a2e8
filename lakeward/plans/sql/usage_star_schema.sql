-- Distinct events and users per UTC date, account, kind of item and operation, with the account's location.
WITH items AS (SELECT guid, min(account_id) AS account_id, min(object_type) AS object_type FROM catalog_assets GROUP BY guid),
places AS (SELECT account_id, min(location) AS location FROM catalog_accounts GROUP BY account_id)
SELECT CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS event_date, i.account_id, p.location, object_type, operation,
       count(DISTINCT record_id) AS events, count(DISTINCT user_id) AS users
FROM audit_records a LEFT JOIN items i ON a.item_id = i.guid LEFT JOIN places p ON p.account_id = i.account_id
GROUP BY ALL
