-- uses: stage_scores
SELECT coalesce(stage, 'ALL') AS stage, coalesce(table_name, 'ALL') AS table_name,
       avg(health_score) AS health_score, count(*) AS score_count
FROM stage_scores s
GROUP BY CUBE (s.stage, s.table_name)
