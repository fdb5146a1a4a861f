SELECT country, year, total_consumption, per_capita, agri_use, industrial_use, household_use, rainfall, groundwater_depletion, CAST(count(*) AS BIGINT) AS n_copies FROM water_usage
GROUP BY ALL HAVING count(*) >= 2
