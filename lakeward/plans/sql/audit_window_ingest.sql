-- Events of blobs listed in the 600 minutes before 2024-12-15 UTC, one per blob and event.
SELECT content_uri, record_id, content_created_at, creation_time, operation, user_id, item_id
FROM audit_records
WHERE content_uri <> ''
  AND content_created_at >= TIMESTAMPTZ '2024-12-15 00:00:00+00' - INTERVAL 600 MINUTE
  AND content_created_at <= TIMESTAMPTZ '2024-12-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY content_uri, record_id
                           ORDER BY content_created_at, creation_time, operation, user_id NULLS LAST, item_id NULLS LAST) = 1
