-- One store row per asset and classification after folding in the whole feed; equal rows count once.
SELECT asset_id, classification, min(created_at) AS first_seen, max(created_at) AS last_seen,
       bool_or(propagate) AS propagate,
       coalesce(list_sort(list(DISTINCT origin) FILTER (WHERE origin IS NOT NULL)), []) AS origins,
       count(*)::BIGINT AS rows
FROM (SELECT DISTINCT asset_id, account_id, classification, propagate, origin, created_at FROM asset_classifications) GROUP BY asset_id, classification
