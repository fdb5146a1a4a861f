SELECT line, CAST(count(*) AS BIGINT) AS n_copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM purchase_lines WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' GROUP BY line HAVING count(*) >= 2
