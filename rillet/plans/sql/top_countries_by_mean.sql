SELECT country, avg(total_consumption) AS mean_consumption FROM water_usage GROUP BY country ORDER BY mean_consumption DESC NULLS LAST, country NULLS FIRST LIMIT 10
