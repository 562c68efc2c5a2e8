-- Per account: the number of assets, and the 100 largest values of object type, source type and
-- classification (each asset once per value), ties by value.
WITH a AS (SELECT * FROM catalog_assets QUALIFY row_number() OVER (PARTITION BY guid) = 1),
f AS (
  SELECT account_id, 'total' AS facet, 'all' AS value, count(*) AS count FROM a GROUP BY account_id
  UNION ALL
  SELECT account_id, 'object_type', coalesce(nullif(object_type, ''), 'Unknown'), count(*) FROM a GROUP BY ALL
  UNION ALL
  SELECT account_id, 'source_type', coalesce(nullif(source_type, ''), 'Unknown'), count(*) FROM a GROUP BY ALL
  UNION ALL
  SELECT c.account_id, 'classification', c.classification, count(DISTINCT c.asset_id)
  FROM asset_classifications c JOIN a ON a.account_id = c.account_id AND a.guid = c.asset_id
  GROUP BY c.account_id, c.classification
)
SELECT account_id, facet, value, CAST(count AS BIGINT) AS count, CAST(rank AS INT) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, facet ORDER BY count DESC, value) AS rank FROM f)
WHERE rank <= 100
