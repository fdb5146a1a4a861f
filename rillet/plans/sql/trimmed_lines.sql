SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM purchase_lines
