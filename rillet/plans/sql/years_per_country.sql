SELECT country, CAST(count(year) AS BIGINT) AS n_years FROM water_usage GROUP BY country
