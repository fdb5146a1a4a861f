WITH p AS (
    SELECT *, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9))[1] AS f1 FROM purchase_lines
), d AS (
    SELECT *, CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f1 AS DATE) END AS sale_date,
           CAST(timezone('UTC', landed_at) AS DATE) AS landed_date
    FROM p
)
SELECT line_id, source_file, sale_date, landed_at, CAST(landed_date - sale_date AS INTEGER) AS days_late
FROM d WHERE landed_date - sale_date > 2
