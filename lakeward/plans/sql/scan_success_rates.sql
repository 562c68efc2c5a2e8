-- Succeeded and failed runs per account and source.
WITH runs AS (SELECT * FROM scan_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT account_id, source_name,
       count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE lower(trim(status)) = 'succeeded')::BIGINT AS succeeded,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed')::BIGINT AS failed,
       (count(*) FILTER (WHERE lower(trim(status)) = 'succeeded'))::DOUBLE / count(*) AS success_ratio
FROM runs GROUP BY account_id, source_name
