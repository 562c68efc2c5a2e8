-- Uses, distinct users and last use per item, densely ranked by uses.
WITH e AS (
  SELECT * FROM audit_records WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY content_created_at, content_uri, client_ip IS NULL, client_ip) = 1
),
i AS (
  SELECT item_id, count(*)::BIGINT AS uses, count(DISTINCT user_id)::BIGINT AS users, max(creation_time) AS last_used
  FROM e GROUP BY item_id
)
SELECT item_id, uses, users, last_used, (dense_rank() OVER (ORDER BY uses DESC))::INT AS rank FROM i
