-- The trimmed, non-empty lines of operators' files.
SELECT list_id, list_kind, line_no, trim(line, E' \t\r\n') AS text FROM key_lists WHERE text <> ''
