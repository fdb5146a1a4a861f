WITH p AS (
    SELECT country, CAST(year AS DOUBLE) - 2000 AS x, total_consumption AS y FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL AND total_consumption IS NOT NULL
)
SELECT country, regr_slope(y, x) AS slope, regr_intercept(y, x) + 25 * regr_slope(y, x) AS forecast_2025,
       CAST(count(*) AS BIGINT) AS n_points
FROM p GROUP BY country HAVING count(DISTINCT x) >= 3
