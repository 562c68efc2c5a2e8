-- Values matching each sensitive type in four audit columns, and their share of non-null values.
WITH v AS (
  SELECT 'user_id' AS "column", user_id AS value FROM audit_records
  UNION ALL SELECT 'client_ip', client_ip FROM audit_records
  UNION ALL SELECT 'item_id', item_id FROM audit_records
  UNION ALL SELECT 'payload', payload FROM audit_records
),
t(info_type, pattern) AS (VALUES
  ('email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
  ('ip_address', '(^|[^0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}([^0-9.]|$)'),
  ('us_ssn', '(^|[^0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}([^0-9]|$)'),
  ('phone', '\([0-9]{3}\) [0-9]{3}-[0-9]{4}'),
  ('card_number', '(^|[^0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}([^0-9]|$)')),
c AS (
  SELECT "column", info_type, count(*) FILTER (WHERE regexp_matches(value, pattern))::BIGINT AS matches,
         count(value) AS non_null
  FROM v, t GROUP BY ALL
)
SELECT "column", info_type, matches, matches / non_null AS ratio FROM c WHERE matches > 0
