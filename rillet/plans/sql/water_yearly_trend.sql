SELECT year, CASE WHEN (CAST(sum(total_consumption) AS VARCHAR) = 'nan') OR isinf(sum(total_consumption)) THEN sum(total_consumption) ELSE CAST(round(TRY_CAST(CAST(sum(total_consumption) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS total_consumption,
       CASE WHEN (CAST(avg(per_capita) AS VARCHAR) = 'nan') OR isinf(avg(per_capita)) THEN avg(per_capita) ELSE CAST(round(TRY_CAST(CAST(avg(per_capita) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS avg_per_capita, CAST(count(country) AS BIGINT) AS n_countries
FROM water_usage GROUP BY year ORDER BY year ASC NULLS FIRST
