WITH a AS (SELECT line_id, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9))[5] AS amount_text FROM purchase_lines)
SELECT line_id, amount_text,
       CASE WHEN regexp_full_match(amount_text, '[\x00-\x20]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|(?i:nan|inf|infinity))[\x00-\x20]*') THEN
            CASE WHEN regexp_full_match(lower(regexp_replace(amount_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
                 ELSE TRY_CAST(regexp_replace(regexp_replace(amount_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS amount
FROM a
