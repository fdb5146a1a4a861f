SELECT * FROM purchase_lines ORDER BY line_id LIMIT 5
