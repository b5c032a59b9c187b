-- uses: source_values
SELECT service, endpoint, field AS canonical_field, canonical_table, count(*) AS records,
       count(exact_text) AS exact_hits, count(as_text) - count(exact_text) AS folded_hits,
       count(*) - count(as_text) AS misses, 100 * count(as_text) / count(*) AS coverage_pct,
       field_type IS NULL AS dropped_at_load
FROM source_values
WHERE NOT nested AND canonical_table IS NOT NULL AND source_path IS NOT NULL
GROUP BY ALL
