WITH p AS (
    SELECT country, CAST(year AS DOUBLE) - 2000 AS x, groundwater_depletion AS y FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL AND groundwater_depletion IS NOT NULL AND NOT (CAST(groundwater_depletion AS VARCHAR) = 'nan')
)
SELECT country, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept_2000, CAST(count(*) AS BIGINT) AS n_points
FROM p GROUP BY country HAVING count(DISTINCT x) >= 2
