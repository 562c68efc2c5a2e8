-- Classified assets per account: label pairs summed, and distinct assets.
WITH a AS (SELECT DISTINCT account_id, guid FROM catalog_assets),
p AS (
  SELECT a.account_id, a.guid, count(*) AS labels
  FROM (SELECT DISTINCT asset_id, classification FROM asset_classifications) c JOIN a ON c.asset_id = a.guid
  GROUP BY ALL
),
t AS (SELECT account_id, count(*) AS total FROM a GROUP BY ALL),
c AS (SELECT account_id, sum(labels) AS classified, count(*) AS exact FROM p GROUP BY ALL)
SELECT x.account_id,
       coalesce(t.total, 0)::BIGINT AS total,
       coalesce(c.classified, 0)::BIGINT AS classified,
       greatest(coalesce(t.total, 0) - coalesce(c.classified, 0), 0)::BIGINT AS unclassified,
       coalesce(c.exact, 0)::BIGINT AS classified_exact
FROM catalog_accounts x LEFT JOIN t USING (account_id) LEFT JOIN c USING (account_id)
