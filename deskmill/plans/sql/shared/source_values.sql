-- One row per raw row and path: the value there, and what it converts to.
-- uses: raw_rows
WITH paths AS (
    SELECT service, endpoint, canonical_table, canonical_field AS field, field_type, source_path
    FROM field_mappings
    UNION ALL
    SELECT service, NULL, NULL, field, NULL, source_path
    FROM (VALUES ('psa', 'changeTime', '_info__lastUpdated'),
                 ('itsm', 'changeTime', 'sys_updated_on'),
                 ('crm', 'changeTime', 'LastModifiedDate'),
                 ('psa', 'dateEntered', '_info__dateEntered'),
                 ('psa', 'dateAcquired', 'dateAcquired'),
                 ('psa', 'birthDay', 'birthDay'),
                 ('psa', 'numberOfEmployees', 'numberOfEmployees'),
                 ('psa', 'annualRevenue', 'annualRevenue'),
                 ('psa', 'leadFlag', 'leadFlag')) AS unmapped(service, field, source_path)
), found AS (
    SELECT r.* EXCLUDE (document), p.canonical_table, p.field, p.field_type, p.source_path,
           document ->> ('/' || regexp_replace(source_path, '__|\.', '/', 'g')) AS exact_text,
           list_reduce(
               regexp_split_to_array(source_path, '__|\.'),
               lambda parent, step: json_extract(parent, '/' || coalesce(
                   list_filter(json_keys(parent), lambda k: k = step)[1],
                   list_filter(json_keys(parent), lambda k: lower(k) = lower(step))[1]))::VARCHAR,
               document) AS json_text
    FROM raw_rows r
    JOIN paths p ON p.service = r.service AND coalesce(p.endpoint, r.endpoint) = r.endpoint
)
SELECT *,
       json_text ->> '$' AS as_text,
       json_type(json_text) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
       CASE WHEN regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(as_text) AS DOUBLE) END AS as_number,
       CASE WHEN is_number THEN as_number <> 0
            ELSE lower(as_text) NOT IN ('', 'false', '0', 'no', 'off') END AS as_flag,
       CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
            THEN try_cast(as_text AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(
                as_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(as_text AS TIMESTAMPTZ) END AS as_iso_time,
       CASE WHEN regexp_full_match(as_text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(as_text, '%m/%d/%Y %H:%M:%S') AT TIME ZONE 'UTC'
            ELSE as_iso_time END AS as_time
FROM found
