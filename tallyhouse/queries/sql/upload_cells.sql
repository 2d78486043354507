SELECT row_no, nullif(regexp_replace(COLUMNS(* EXCLUDE row_no), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS "\0"
FROM upload_lines
