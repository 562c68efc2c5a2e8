-- Assets added per account and UTC month, with the running total.
WITH a AS (SELECT account_id, created_at FROM catalog_assets QUALIFY row_number() OVER (PARTITION BY guid) = 1),
m AS (
  SELECT account_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS added
  FROM a GROUP BY ALL
)
SELECT account_id, month, added,
       (sum(added) OVER (PARTITION BY account_id ORDER BY month ROWS UNBOUNDED PRECEDING))::BIGINT AS cumulative
FROM m
