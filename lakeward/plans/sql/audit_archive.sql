-- Distinct events per UTC event date.
SELECT (creation_time AT TIME ZONE 'UTC')::DATE AS event_date, count(DISTINCT record_id)::BIGINT AS events
FROM audit_records GROUP BY ALL
