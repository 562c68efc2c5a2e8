-- Assets with two or more distinct sensitivity labels, and the strongest.
WITH s AS (
  SELECT DISTINCT asset_id, classification FROM asset_classifications WHERE starts_with(classification, 'Sensitivity.')
),
r AS (
  SELECT asset_id, classification,
         CASE split_part(classification, '.', -1) WHEN 'Public' THEN 1 WHEN 'General' THEN 2
              WHEN 'Confidential' THEN 3 WHEN 'HighlyConfidential' THEN 4 ELSE 0 END AS rank
  FROM s
)
SELECT asset_id, list_sort(list(classification)) AS labels, arg_max(classification, (rank, classification)) AS strongest
FROM r GROUP BY asset_id HAVING count(*) >= 2
