WITH per AS (
    SELECT country, CAST(count(*) AS BIGINT) AS n_rows FROM water_usage WHERE country IS NOT NULL GROUP BY country
), keyed AS (SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country_key, country, n_rows FROM per)
SELECT country_key, country, n_rows FROM keyed
WHERE country_key IN (SELECT country_key FROM keyed GROUP BY 1 HAVING count(*) >= 2)
