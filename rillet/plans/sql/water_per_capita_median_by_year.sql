SELECT year, quantile_cont(per_capita, 0.5) AS median_per_capita, CAST(count(*) AS BIGINT) AS n
FROM water_usage WHERE year IS NOT NULL AND per_capita IS NOT NULL GROUP BY year
