-- Forms of text per column of the scan runs: A for upper-case letters, a for others, 9 for digits.
WITH cells AS (
  UNPIVOT (SELECT run_id, account_id, source_name, scan_name, status, start_time, end_time FROM scan_runs)
  ON COLUMNS(*) INTO NAME "column" VALUE value
),
forms AS (
  SELECT "column", value,
         regexp_replace(regexp_replace(regexp_replace(value, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]', 'a', 'g'), '\p{Lu}', 'A', 'g'), '\p{Nd}', '9', 'g') AS pattern
  FROM cells
)
SELECT "column", pattern, count(*)::BIGINT AS value_count, count(DISTINCT value)::BIGINT AS distinct_values,
       (count(*) / sum(count(*)) OVER (PARTITION BY "column"))::DOUBLE AS share
FROM forms GROUP BY "column", pattern
