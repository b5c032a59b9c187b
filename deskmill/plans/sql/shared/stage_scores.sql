-- uses: ingestion_scores, transformation_scores, loading_scores, validation_scores
SELECT 'ingestion' AS stage, * FROM ingestion_scores
UNION ALL BY NAME SELECT 'transformation' AS stage, * FROM transformation_scores
UNION ALL BY NAME SELECT 'loading' AS stage, * FROM loading_scores
UNION ALL BY NAME SELECT 'validation' AS stage, * FROM validation_scores
