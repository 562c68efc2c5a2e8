-- Downstream assets of each highly confidential asset within ten hops, with the fewest steps.
WITH RECURSIVE
seeds AS (SELECT DISTINCT asset_id AS seed FROM asset_classifications WHERE classification = 'Sensitivity.HighlyConfidential'),
edges AS (SELECT DISTINCT src_guid AS src, dst_guid AS dst FROM lineage_edges WHERE src_guid <> dst_guid),
walk(seed, asset_id, depth) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT w.seed, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.asset_id WHERE w.depth < 10
)
SELECT seed, asset_id, CAST(min(depth) AS INT) AS depth
FROM walk WHERE asset_id <> seed
GROUP BY seed, asset_id
