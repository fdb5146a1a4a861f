WITH p AS (
    SELECT line_id, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS fields, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM purchase_lines
), a AS (
    SELECT line_id, fields[5] AS amount_text FROM p WHERE t <> '' AND len(fields) >= 5
), v AS (
    SELECT line_id, amount_text,
           CASE WHEN regexp_full_match(amount_text, '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(regexp_replace(amount_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS strict_amount,
           CASE WHEN regexp_full_match(amount_text, '[\x00-\x20]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|(?i:nan|inf|infinity))[\x00-\x20]*') THEN
                CASE WHEN regexp_full_match(lower(regexp_replace(amount_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
                     ELSE TRY_CAST(regexp_replace(regexp_replace(amount_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS lenient_amount
    FROM a
)
SELECT * FROM v WHERE strict_amount IS DISTINCT FROM lenient_amount
