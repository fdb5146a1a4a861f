SELECT year, sum(total_consumption * agri_use / 100) AS agri_volume,
       sum(total_consumption * industrial_use / 100) AS industrial_volume,
       sum(total_consumption * household_use / 100) AS household_volume, CAST(count(*) AS BIGINT) AS n_rows
FROM water_usage
WHERE year IS NOT NULL AND total_consumption IS NOT NULL AND NOT (CAST(total_consumption AS VARCHAR) = 'nan')
  AND agri_use IS NOT NULL AND NOT (CAST(agri_use AS VARCHAR) = 'nan') AND industrial_use IS NOT NULL AND NOT (CAST(industrial_use AS VARCHAR) = 'nan')
  AND household_use IS NOT NULL AND NOT (CAST(household_use AS VARCHAR) = 'nan')
GROUP BY year
