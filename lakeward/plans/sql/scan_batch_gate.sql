-- Per delivery batch: distinct messages, parsed records, successful ones, and whether labelling must run.
WITH m AS (
  SELECT * FROM scan_messages
  QUALIFY row_number() OVER (PARTITION BY batch_id, message_id
                             ORDER BY received_at, batch_id, broker_partition, body, enqueued_at, account_id) = 1
),
t AS (SELECT batch_id, message_id, TRY(decode(body)) AS text FROM m),
whole AS (SELECT batch_id, message_id, CAST(text AS JSON) AS doc FROM t WHERE text IS NOT NULL AND json_valid(text)),
listed AS (
  SELECT batch_id, message_id,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records')
              WHEN json_type(doc) = 'ARRAY' THEN doc END AS arr
  FROM whole
),
from_lists AS (
  SELECT batch_id, message_id, k.i AS ord, json_extract(arr, '$[' || k.i || ']') AS record
  FROM listed, range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT)) AS k(i)
  WHERE arr IS NOT NULL
),
singles AS (
  SELECT batch_id, message_id, 0 AS ord, doc AS record FROM whole
  WHERE json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.records'), '') <> 'ARRAY'
),
split AS (
  SELECT batch_id, message_id, string_split_regex(text, '\r\n|\r|\n') AS lines FROM t
  WHERE text IS NOT NULL AND NOT json_valid(text)
),
line_rows AS (
  SELECT batch_id, message_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS ord FROM split
),
from_lines AS (
  SELECT batch_id, message_id, ord, CAST(line AS JSON) AS record FROM line_rows WHERE json_valid(line)
),
recs AS (
  SELECT batch_id, message_id, CAST(row_number() OVER (PARTITION BY batch_id, message_id ORDER BY ord) - 1 AS INT) AS pos, record
  FROM (SELECT * FROM from_lists WHERE json_type(record) = 'OBJECT' UNION ALL SELECT * FROM singles UNION ALL SELECT * FROM from_lines)
),
s AS (SELECT batch_id, (CASE WHEN json_type(record) <> 'OBJECT' THEN NULL WHEN (json_type(record, '$.properties.resultType') = 'VARCHAR' AND lower(regexp_replace(json_extract_string(record, '$.properties.resultType'), '^\s+|\s+$', '', 'g')) IN ('succeeded', 'completed', 'partiallysucceeded')) THEN 'properties.resultType' WHEN (json_type(record, '$.properties.status') = 'VARCHAR' AND lower(regexp_replace(json_extract_string(record, '$.properties.status'), '^\s+|\s+$', '', 'g')) IN ('succeeded', 'completed', 'partiallysucceeded')) THEN 'properties.status' WHEN (json_type(record, '$.data.status') = 'VARCHAR' AND lower(regexp_replace(json_extract_string(record, '$.data.status'), '^\s+|\s+$', '', 'g')) IN ('succeeded', 'completed', 'partiallysucceeded')) THEN 'data.status' WHEN (json_type(record, '$.data.resultType') = 'VARCHAR' AND lower(regexp_replace(json_extract_string(record, '$.data.resultType'), '^\s+|\s+$', '', 'g')) IN ('succeeded', 'completed', 'partiallysucceeded')) THEN 'data.resultType' WHEN (json_type(record, '$.status') = 'VARCHAR' AND lower(regexp_replace(json_extract_string(record, '$.status'), '^\s+|\s+$', '', 'g')) IN ('succeeded', 'completed', 'partiallysucceeded')) THEN 'status' WHEN (json_type(record, '$.resultType') = 'VARCHAR' AND lower(regexp_replace(json_extract_string(record, '$.resultType'), '^\s+|\s+$', '', 'g')) IN ('succeeded', 'completed', 'partiallysucceeded')) THEN 'resultType' END) IS NOT NULL AS ok FROM recs),
ev AS (SELECT batch_id, count(DISTINCT message_id) AS events FROM scan_messages GROUP BY batch_id),
pr AS (SELECT batch_id, count(*) AS parsed, count(*) FILTER (WHERE ok) AS successful FROM s GROUP BY batch_id)
SELECT ev.batch_id, CAST(events AS BIGINT) AS events, CAST(coalesce(parsed, 0) AS BIGINT) AS parsed,
       CAST(coalesce(successful, 0) AS BIGINT) AS successful, coalesce(parsed, 0) = 0 OR coalesce(successful, 0) > 0 AS should_run
FROM ev LEFT JOIN pr USING (batch_id)
