-- uses: ingestion_scores
SELECT * FROM ingestion_scores
