-- Bursts of failed sign-ins (5 in 10 minutes) and of exported rows (over 1,000,000 in an hour), tested over the span that
-- ends with each event; spans of one rule and user that share an event are one incident.
WITH e AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM audit_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY content_created_at NULLS LAST, creation_time NULLS LAST,
                             operation NULLS LAST, user_id NULLS LAST, payload NULLS LAST, item_id NULLS LAST) = 1
),
r AS (
  SELECT CASE WHEN operation = 'SignInFailed' THEN 'failed_sign_in' ELSE 'mass_export' END AS rule, user_id, record_id, item_id,
         creation_time AS ts, coalesce(TRY_CAST(json_extract_string(doc, '$.ExportedRowCount') AS BIGINT), 0) AS exported
  FROM e WHERE operation IN ('SignInFailed', 'ExportReport', 'ExportArtifact', 'DownloadFile') AND creation_time IS NOT NULL
),
spans AS (
  SELECT b.rule, b.user_id, min(a.ts) AS first, b.ts AS last
  FROM (SELECT DISTINCT rule, user_id, ts FROM r) b
  JOIN r a ON a.rule = b.rule AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.ts <= b.ts
          AND a.ts > b.ts - CASE WHEN b.rule = 'mass_export' THEN INTERVAL 60 MINUTES ELSE INTERVAL 10 MINUTES END
  GROUP BY b.rule, b.user_id, b.ts
  HAVING CASE WHEN b.rule = 'mass_export' THEN sum(a.exported) > 1000000 ELSE count(*) >= 5 END
),
flagged AS (
  SELECT *, coalesce(first > max(last) OVER (PARTITION BY rule, user_id ORDER BY last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS new
  FROM spans
),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY rule, user_id ORDER BY last) AS n FROM flagged),
i AS (SELECT rule, user_id, min(first) AS started_at, max(last) AS ended_at FROM numbered GROUP BY rule, user_id, n)
SELECT i.rule, i.user_id, started_at, ended_at, count(*) AS events, CAST(sum(exported) AS BIGINT) AS exported_rows,
       count(DISTINCT item_id) FILTER (WHERE item_id IN (
         SELECT asset_id FROM asset_classifications WHERE classification = 'Sensitivity.HighlyConfidential')) AS confidential_items
FROM i JOIN r ON r.rule = i.rule AND r.user_id IS NOT DISTINCT FROM i.user_id AND r.ts BETWEEN started_at AND ended_at
GROUP BY i.rule, i.user_id, started_at, ended_at
