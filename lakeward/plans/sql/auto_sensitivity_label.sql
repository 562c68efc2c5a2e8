-- Suggested label per catalogued asset from its detected types; the highest rank wins.
WITH ranks(classification, rank) AS (VALUES
  ('builtin.us_ssn', 4), ('builtin.credit_card', 4), ('custom.medical_record_no', 4),
  ('builtin.email_address', 3), ('builtin.phone_number', 3), ('builtin.person_name', 3), ('custom.member_id', 3),
  ('builtin.ip_address', 2)),
d AS (
  SELECT DISTINCT c.asset_id, c.classification, r.rank
  FROM asset_classifications c JOIN ranks r USING (classification)
  WHERE c.asset_id IN (SELECT guid FROM catalog_assets)
)
SELECT asset_id,
       CASE max(rank) WHEN 4 THEN 'Sensitivity.HighlyConfidential' WHEN 3 THEN 'Sensitivity.Confidential'
                      ELSE 'Sensitivity.General' END AS label,
       list_sort(list(classification)) AS types
FROM d GROUP BY asset_id
