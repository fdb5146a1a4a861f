SELECT country, avg(total_consumption) AS mean_consumption FROM water_usage GROUP BY country
