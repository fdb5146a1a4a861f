SELECT country, year, CASE WHEN (CAST(total_consumption AS VARCHAR) = 'nan') OR isinf(total_consumption) THEN total_consumption ELSE CAST(round(TRY_CAST(CAST(total_consumption AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) END AS total_consumption,
       CASE WHEN (CAST(groundwater_depletion AS VARCHAR) = 'nan') OR isinf(groundwater_depletion) THEN groundwater_depletion ELSE CAST(round(TRY_CAST(CAST(groundwater_depletion AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS groundwater_depletion, CASE WHEN (CAST(agri_use AS VARCHAR) = 'nan') OR isinf(agri_use) THEN agri_use ELSE CAST(round(TRY_CAST(CAST(agri_use AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS agri_use,
       CASE WHEN (CAST(rainfall AS VARCHAR) = 'nan') OR isinf(rainfall) THEN rainfall ELSE CAST(round(TRY_CAST(CAST(rainfall AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS rainfall
FROM water_usage WHERE (groundwater_depletion > 3.0 AND agri_use > 50.0 AND rainfall < 1000.0) ORDER BY country ASC NULLS FIRST, year ASC NULLS FIRST
