-- The accepted raw rows of time entries with their canonical fields.
-- uses: records
SELECT tenant_id, record_seq, service AS source_system, fetched_at, id,
       texts['company_id'] AS company_id,
       texts['company_name'] AS company_name,
       texts['charge_to_id'] AS charge_to_id,
       texts['charge_to_type'] AS charge_to_type,
       texts['member_id'] AS member_id,
       texts['member_name'] AS member_name,
       texts['location_id'] AS location_id,
       texts['business_unit_id'] AS business_unit_id,
       texts['work_type_id'] AS work_type_id,
       texts['work_type_name'] AS work_type_name,
       texts['work_role_id'] AS work_role_id,
       texts['work_role_name'] AS work_role_name,
       texts['agreement_id'] AS agreement_id,
       texts['agreement_name'] AS agreement_name,
       times['time_start'] AS time_start,
       times['time_end'] AS time_end,
       numbers['hours_deduct'] AS hours_deduct,
       numbers['actual_hours'] AS actual_hours,
       texts['billable_option'] AS billable_option,
       texts['notes'] AS notes,
       texts['internal_notes'] AS internal_notes,
       times['date_entered'] AS date_entered,
       texts['entered_by'] AS entered_by,
       times['last_updated'] AS last_updated,
       texts['last_updated_by'] AS last_updated_by
FROM records
WHERE canonical_table = 'time_entries' AND accepted
