WITH p AS (
    SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS fields FROM purchase_lines
), r AS (
    SELECT line_id, source_file, line,
           CASE WHEN t = '' THEN 'blank' WHEN len(fields) < 6 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(fields[5], '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*') THEN 'bad_amount' END AS reason
    FROM p
)
SELECT line_id, source_file, reason, line FROM r WHERE reason IS NOT NULL
