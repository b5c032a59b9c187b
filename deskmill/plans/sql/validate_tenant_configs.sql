SELECT tenant_id, service,
       list_filter([
           if(regexp_full_match(tenant_id, '[a-zA-Z0-9_-]+'), NULL, 'bad_tenant_id'),
           if(company_name <> '', NULL, 'missing_company_name'),
           CASE WHEN enabled IS NULL THEN 'missing_enabled' WHEN NOT enabled THEN 'not_enabled' END
       ], lambda e: e IS NOT NULL) AS errors,
       len(errors) = 0 AS is_valid
FROM tenant_services
