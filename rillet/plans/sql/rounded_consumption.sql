SELECT country, year, total_consumption, CASE WHEN (CAST(total_consumption AS VARCHAR) = 'nan') OR isinf(total_consumption) THEN total_consumption ELSE CAST(round(TRY_CAST(CAST(total_consumption AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS places_1,
       CASE WHEN (CAST(total_consumption AS VARCHAR) = 'nan') OR isinf(total_consumption) THEN total_consumption ELSE CAST(round(TRY_CAST(CAST(total_consumption AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS places_2, CASE WHEN (CAST(total_consumption AS VARCHAR) = 'nan') OR isinf(total_consumption) THEN total_consumption ELSE CAST(round(TRY_CAST(CAST(total_consumption AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) END AS places_3
FROM water_usage
