-- Security alerts: per rule, user and UTC tumbling window, the sum or count of distinct events, where it
-- reaches the rule's threshold.  Of the copies of an event the earliest arrival counts, then the smallest
-- by time, operation, user and payload.
WITH e AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM audit_records
  QUALIFY row_number() OVER (PARTITION BY record_id
                             ORDER BY content_created_at, creation_time, operation, user_id, payload) = 1
),
c AS (
  SELECT 'mass_export' AS rule, user_id, creation_time, 60 AS minutes,
         coalesce(TRY_CAST(json_extract_string(doc, '$.ExportedRowCount') AS BIGINT), 0) AS value
  FROM e WHERE operation IN ('ExportReport', 'ExportArtifact', 'DownloadFile')
  UNION ALL
  SELECT 'failed_sign_in', user_id, creation_time, 10, 1 FROM e WHERE operation = 'SignInFailed'
  UNION ALL
  SELECT 'off_hours', user_id, creation_time, 1440, 1 FROM e
  WHERE hour(creation_time) IN (22, 23, 0, 1, 2, 3, 4, 5) OR dayofweek(creation_time) IN (0, 6)
  UNION ALL
  SELECT 'external_share', user_id, creation_time, 1440, 1 FROM e
  WHERE operation = 'ShareItem' AND contains(json_extract_string(doc, '$.SharedWith'), '@')
    AND lower(regexp_extract(json_extract_string(doc, '$.SharedWith'), '@([^@]*)$', 1)) <> 'corp.example.org'
  UNION ALL
  SELECT 'admin_change', user_id, creation_time, 1440, 1 FROM e
  WHERE operation IN ('UpdateWorkspaceAccess', 'AddGroupMembers')
),
w AS (
  SELECT rule, user_id, value, minutes,
         make_timestamp(CAST(floor(epoch_us(creation_time) / (minutes * 60000000::BIGINT)) AS BIGINT) * minutes * 60000000::BIGINT) AS window_start
  FROM c
)
SELECT rule, user_id, window_start, window_start + to_minutes(minutes) AS window_end, CAST(sum(value) AS BIGINT) AS value
FROM w
GROUP BY rule, user_id, window_start, minutes
HAVING (rule = 'mass_export' AND sum(value) > 1000000)
    OR (rule = 'failed_sign_in' AND sum(value) >= 5)
    OR (rule = 'off_hours' AND sum(value) >= 10)
    OR (rule IN ('external_share', 'admin_change') AND sum(value) >= 1)
