-- uses: mapped_columns
SELECT * FROM mapped_columns
