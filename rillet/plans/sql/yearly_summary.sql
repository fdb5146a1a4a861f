SELECT year, sum(total_consumption) AS total_consumption, avg(per_capita) AS mean_per_capita,
       CAST(count(country) AS BIGINT) AS n_countries, CAST(count(*) AS BIGINT) AS n_rows
FROM water_usage GROUP BY year
