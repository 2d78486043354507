-- uses: upload_clean_lines
SELECT * FROM upload_clean_lines WHERE is_valid
