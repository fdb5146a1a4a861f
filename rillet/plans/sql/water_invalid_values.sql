SELECT country, year, 'year' AS "column", CAST(year AS DOUBLE) AS value, 'year_out_of_range' AS reason FROM water_usage WHERE year IS NULL OR year NOT BETWEEN 2000 AND 2024
UNION ALL
SELECT country, year, 'total_consumption' AS "column", total_consumption AS value, CASE WHEN (CAST(total_consumption AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN total_consumption < 0 THEN 'negative' END AS reason FROM water_usage WHERE total_consumption IS NOT NULL AND (CASE WHEN (CAST(total_consumption AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN total_consumption < 0 THEN 'negative' END) IS NOT NULL
UNION ALL
SELECT country, year, 'per_capita' AS "column", per_capita AS value, CASE WHEN (CAST(per_capita AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN per_capita < 0 THEN 'negative' END AS reason FROM water_usage WHERE per_capita IS NOT NULL AND (CASE WHEN (CAST(per_capita AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN per_capita < 0 THEN 'negative' END) IS NOT NULL
UNION ALL
SELECT country, year, 'agri_use' AS "column", agri_use AS value, CASE WHEN (CAST(agri_use AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN agri_use < 0 THEN 'negative' WHEN agri_use > 100 THEN 'share_over_100' END AS reason FROM water_usage WHERE agri_use IS NOT NULL AND (CASE WHEN (CAST(agri_use AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN agri_use < 0 THEN 'negative' WHEN agri_use > 100 THEN 'share_over_100' END) IS NOT NULL
UNION ALL
SELECT country, year, 'industrial_use' AS "column", industrial_use AS value, CASE WHEN (CAST(industrial_use AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN industrial_use < 0 THEN 'negative' WHEN industrial_use > 100 THEN 'share_over_100' END AS reason FROM water_usage WHERE industrial_use IS NOT NULL AND (CASE WHEN (CAST(industrial_use AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN industrial_use < 0 THEN 'negative' WHEN industrial_use > 100 THEN 'share_over_100' END) IS NOT NULL
UNION ALL
SELECT country, year, 'household_use' AS "column", household_use AS value, CASE WHEN (CAST(household_use AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN household_use < 0 THEN 'negative' WHEN household_use > 100 THEN 'share_over_100' END AS reason FROM water_usage WHERE household_use IS NOT NULL AND (CASE WHEN (CAST(household_use AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN household_use < 0 THEN 'negative' WHEN household_use > 100 THEN 'share_over_100' END) IS NOT NULL
UNION ALL
SELECT country, year, 'rainfall' AS "column", rainfall AS value, CASE WHEN (CAST(rainfall AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN rainfall < 0 THEN 'negative' END AS reason FROM water_usage WHERE rainfall IS NOT NULL AND (CASE WHEN (CAST(rainfall AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN rainfall < 0 THEN 'negative' END) IS NOT NULL
UNION ALL
SELECT country, year, 'groundwater_depletion' AS "column", groundwater_depletion AS value, CASE WHEN (CAST(groundwater_depletion AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN groundwater_depletion < 0 THEN 'negative' END AS reason FROM water_usage WHERE groundwater_depletion IS NOT NULL AND (CASE WHEN (CAST(groundwater_depletion AS VARCHAR) = 'nan') THEN 'not_a_number' WHEN groundwater_depletion < 0 THEN 'negative' END) IS NOT NULL
