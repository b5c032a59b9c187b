-- uses: records
SELECT DISTINCT record_seq, tenant_id,
       CASE WHEN canonical_table IS NULL THEN 'unmapped' WHEN accepted THEN 'written'
            ELSE 'rejected' END AS outcome,
       canonical_table, if(accepted, id, NULL) AS id,
       if(accepted, last_updated, NULL) AS last_updated
FROM records
WHERE NOT nested
