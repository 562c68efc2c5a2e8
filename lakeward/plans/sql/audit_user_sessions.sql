-- Sessions per user: over distinct events in time order, a gap of more than 30 minutes starts a new
-- session.  An event is its earliest arrival (blob time, then blob, copies with an address first).
WITH e AS (
  SELECT record_id, user_id, creation_time, operation
  FROM audit_records
  QUALIFY row_number() OVER (PARTITION BY record_id
                             ORDER BY content_created_at, content_uri, client_ip IS NULL, client_ip) = 1
),
g AS (
  SELECT *, lag(creation_time) OVER (PARTITION BY user_id ORDER BY creation_time, record_id) AS prev FROM e
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR creation_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY creation_time, record_id ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT user_id, min(creation_time) AS session_start, max(creation_time) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT operation) AS BIGINT) AS operations
FROM s
GROUP BY user_id, session
