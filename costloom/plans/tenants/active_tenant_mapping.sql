FROM unended_mappings
SELECT * EXCLUDE (principal_type, tenant_name, notes)
