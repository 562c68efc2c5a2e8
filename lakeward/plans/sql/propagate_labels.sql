-- Sensitivity labels flagged for propagation flowing down lineage: per label a breadth-first walk from all
-- of its origins; an asset keeps the first depth it is reached at and the smallest origin at that depth,
-- and assets already carrying the label are left out.
WITH RECURSIVE
origins AS (
  SELECT DISTINCT classification AS label, asset_id FROM asset_classifications
  WHERE propagate AND starts_with(classification, 'Sensitivity.')
),
edges AS (SELECT DISTINCT src_guid AS src, dst_guid AS dst FROM lineage_edges WHERE src_guid <> dst_guid),
walk(label, asset_id, depth, origin) USING KEY (label, asset_id) AS (
  SELECT label, asset_id, 0, asset_id FROM origins
  UNION
  SELECT w.label, e.dst, min(w.depth) + 1, min(w.origin)
  FROM walk w JOIN edges e ON e.src = w.asset_id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.label = w.label AND r.asset_id = e.dst)
  GROUP BY w.label, e.dst
)
SELECT asset_id, label, origin, CAST(depth AS INT) AS depth
FROM walk
WHERE depth > 0
  AND NOT EXISTS (SELECT 1 FROM asset_classifications c WHERE c.asset_id = walk.asset_id AND c.classification = walk.label)
