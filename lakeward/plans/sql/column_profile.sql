-- Exact profile of every column of the catalog export: rows, nulls, distinct non-null values and,
-- for text columns, the shortest and longest length.
SELECT 'guid' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(guid) AS BIGINT) AS nulls,
       CAST(count(DISTINCT guid) AS BIGINT) AS distinct_values, CAST(min(length(guid)) AS INT) AS min_length, CAST(max(length(guid)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'id' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_values, CAST(min(length(id)) AS INT) AS min_length, CAST(max(length(id)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'account_id' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT account_id) AS BIGINT) AS distinct_values, CAST(min(length(account_id)) AS INT) AS min_length, CAST(max(length(account_id)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'name' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_values, CAST(min(length(name)) AS INT) AS min_length, CAST(max(length(name)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'qualified_name' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(qualified_name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT qualified_name) AS BIGINT) AS distinct_values, CAST(min(length(qualified_name)) AS INT) AS min_length, CAST(max(length(qualified_name)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'object_type' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(object_type) AS BIGINT) AS nulls,
       CAST(count(DISTINCT object_type) AS BIGINT) AS distinct_values, CAST(min(length(object_type)) AS INT) AS min_length, CAST(max(length(object_type)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'source_type' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(source_type) AS BIGINT) AS nulls,
       CAST(count(DISTINCT source_type) AS BIGINT) AS distinct_values, CAST(min(length(source_type)) AS INT) AS min_length, CAST(max(length(source_type)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'source_name' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(source_name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT source_name) AS BIGINT) AS distinct_values, CAST(min(length(source_name)) AS INT) AS min_length, CAST(max(length(source_name)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'collection' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(collection) AS BIGINT) AS nulls,
       CAST(count(DISTINCT collection) AS BIGINT) AS distinct_values, CAST(min(length(collection)) AS INT) AS min_length, CAST(max(length(collection)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'description' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(description) AS BIGINT) AS nulls,
       CAST(count(DISTINCT description) AS BIGINT) AS distinct_values, CAST(min(length(description)) AS INT) AS min_length, CAST(max(length(description)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'owner' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(owner) AS BIGINT) AS nulls,
       CAST(count(DISTINCT owner) AS BIGINT) AS distinct_values, CAST(min(length(owner)) AS INT) AS min_length, CAST(max(length(owner)) AS INT) AS max_length
FROM catalog_assets
UNION ALL
SELECT 'created_at' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(created_at) AS BIGINT) AS nulls,
       CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_values, CAST(NULL AS INT) AS min_length, CAST(NULL AS INT) AS max_length
FROM catalog_assets
