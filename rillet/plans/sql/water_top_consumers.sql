SELECT country, CASE WHEN (CAST(avg(total_consumption) AS VARCHAR) = 'nan') OR isinf(avg(total_consumption)) THEN avg(total_consumption) ELSE CAST(round(TRY_CAST(CAST(avg(total_consumption) AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) END AS avg_consumption, CAST(count(year) AS BIGINT) AS n_years
FROM water_usage GROUP BY country
ORDER BY avg_consumption DESC NULLS LAST, country ASC NULLS FIRST LIMIT 10
