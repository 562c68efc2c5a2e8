-- Distinct events and users per operation and UTC hour of event time.
SELECT operation, date_trunc('hour', creation_time) AS window_start, count(DISTINCT record_id)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM audit_records GROUP BY ALL
