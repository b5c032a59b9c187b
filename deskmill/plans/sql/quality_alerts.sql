-- uses: stage_scores
SELECT s.stage, table_name, metric, (to_json(s) ->> metric)::DOUBLE AS observed,
       threshold::DOUBLE AS threshold, direction
FROM stage_scores s
JOIN (VALUES ('ingestion', 'error_rate', 'above', 5),
             ('ingestion', 'success_rate', 'below', 95),
             ('transformation', 'success_rate', 'below', 95),
             ('transformation', 'mapping_errors', 'above', 0),
             ('loading', 'duplicate_count', 'above', 50),
             ('loading', 'scd_violations', 'above', 0),
             ('validation', 'freshness_hours', 'above', 24),
             ('validation', 'completeness', 'below', 90),
             (NULL, 'health_score', 'below', 80)) AS r(stage, metric, direction, threshold)
    ON coalesce(r.stage, s.stage) = s.stage
WHERE if(direction = 'above', observed > threshold, observed < threshold)
