-- Attributes of every catalog account, copied as they are.
SELECT account_id, display_name AS name, location, sku_name AS sku, capacity, provisioning_state AS state,
       public_network_access AS network_access, managed_resource_group AS managed_group, created_at,
       endpoints."catalog" AS catalog_endpoint, endpoints.scan AS scan_endpoint
FROM catalog_accounts
