WITH g AS (
    SELECT d, r FROM (VALUES (2.0), (2.5), (3.0), (3.5), (4.0)) dv(d), (VALUES (500.0), (750.0), (1000.0), (1250.0), (1500.0)) rv(r)
), w AS (SELECT *, 1 AS one FROM water_usage)
SELECT CAST(g.d AS DOUBLE) AS depletion_above, CAST(g.r AS DOUBLE) AS rainfall_below,
       CAST(count(w.one) AS BIGINT) AS n_records, CAST(count(DISTINCT w.country) AS BIGINT) AS n_countries
FROM g LEFT JOIN w ON w.groundwater_depletion > g.d AND w.agri_use > 50.0 AND w.rainfall < g.r
GROUP BY 1, 2
