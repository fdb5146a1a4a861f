WITH k AS (
    SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country_key, year,
           max(total_consumption) FILTER (WHERE NOT isnan(total_consumption)) AS consumption
    FROM water_usage WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT country_key, avg(consumption) AS avg_consumption, count(*) AS n_years, count(consumption) AS n_years_valued,
       min(year) AS first_year, max(year) AS last_year, max(year) - min(year) + 1 - count(*) AS n_missing_years
FROM k GROUP BY country_key
