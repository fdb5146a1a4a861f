WITH p AS (
    SELECT *, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9))[1] AS f1 FROM purchase_lines
), d AS (
    SELECT *, CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f1 AS DATE) END AS sale_date,
           CAST(timezone('UTC', landed_at) AS DATE) AS landed_date
    FROM p
), k AS (
    SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS fields FROM d
)
SELECT source_file, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE t = '') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE t <> '' AND len(fields) >= 6 AND regexp_full_match(fields[5], '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*')) AS BIGINT) AS n_kept,
       CAST(count(*) FILTER (WHERE landed_date - sale_date > 2) AS BIGINT) AS n_late
FROM k GROUP BY source_file
