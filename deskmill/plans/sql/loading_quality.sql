-- uses: loading_scores
SELECT * FROM loading_scores
