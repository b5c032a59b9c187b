-- uses: transformation_scores
SELECT * FROM transformation_scores
