WITH per AS (
    SELECT city, CAST(count(*) AS BIGINT) AS n_rows FROM purchases WHERE city IS NOT NULL GROUP BY city
), keyed AS (
    SELECT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS city_key, city, n_rows FROM per
)
SELECT city_key, city, n_rows FROM keyed
WHERE city_key IN (SELECT city_key FROM keyed GROUP BY 1 HAVING count(*) >= 2)
