-- Distinct Process entities per catalog account.
SELECT a.account_id,
       coalesce((SELECT count(DISTINCT guid) FROM catalog_assets c
                 WHERE c.account_id = a.account_id AND c.object_type = 'Process'), 0)::BIGINT AS process_entities
FROM catalog_accounts a
