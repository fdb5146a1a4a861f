SELECT line_id, line AS value FROM purchase_lines WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
