-- Analytics events with hashed users, masked addresses and the year only.
WITH e AS (
  SELECT * FROM audit_records WHERE workload = 'Analytics'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY content_created_at, client_ip IS NULL, creation_time, operation,
                                      user_id, client_ip, item_id) = 1
)
SELECT record_id,
       year(creation_time AT TIME ZONE 'UTC')::INT AS event_year,
       operation,
       sha256('gov-salt-1:' || user_id) AS user_hash,
       CASE WHEN regexp_matches(client_ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
            THEN regexp_extract(client_ip, '^([0-9]+\.[0-9]+\.[0-9]+)\.', 1) || '.x' END AS client_ip,
       item_id
FROM e
