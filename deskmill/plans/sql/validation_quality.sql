-- uses: validation_scores
SELECT * FROM validation_scores
