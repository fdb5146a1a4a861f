WITH d AS (
    SELECT country, year, total_consumption, per_capita, agri_use, industrial_use, household_use, rainfall, groundwater_depletion, count(*) AS c FROM water_usage WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT country, year, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       min(total_consumption) AS min_total, max(total_consumption) AS max_total
FROM d GROUP BY country, year HAVING count(*) >= 2
