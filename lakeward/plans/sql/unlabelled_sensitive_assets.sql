-- Assets whose detected types call for a sensitivity label but that carry no Sensitivity.* classification.
WITH ranks(classification, rank) AS (VALUES
  ('builtin.us_ssn', 4), ('builtin.credit_card', 4), ('custom.medical_record_no', 4),
  ('builtin.email_address', 3), ('builtin.phone_number', 3), ('builtin.person_name', 3), ('custom.member_id', 3),
  ('builtin.ip_address', 2)),
a AS (SELECT * FROM catalog_assets QUALIFY row_number() OVER (PARTITION BY guid) = 1),
s AS (
  SELECT c.asset_id, max(r.rank) AS rank
  FROM asset_classifications c JOIN ranks r USING (classification)
  WHERE c.asset_id IN (SELECT guid FROM a)
  GROUP BY c.asset_id
)
SELECT s.asset_id, a.account_id, a.object_type, a.name,
       CASE s.rank WHEN 4 THEN 'Sensitivity.HighlyConfidential' WHEN 3 THEN 'Sensitivity.Confidential'
                   ELSE 'Sensitivity.General' END AS suggested_label
FROM s JOIN a ON a.guid = s.asset_id
WHERE s.asset_id NOT IN (SELECT asset_id FROM asset_classifications WHERE starts_with(classification, 'Sensitivity.'))
