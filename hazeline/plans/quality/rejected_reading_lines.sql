SELECT line_id, file_name, line, reason FROM checked_lines WHERE reason IS NOT NULL
