WITH p AS (SELECT line_id, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM purchase_lines WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '')
SELECT line_id, f[4] AS category, f[5] AS amount_text FROM p WHERE len(f) >= 6
