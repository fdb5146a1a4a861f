WITH r AS (
    SELECT DISTINCT country, year FROM water_usage WHERE country IS NOT NULL AND year IS NOT NULL AND (groundwater_depletion > 3.0 AND agri_use > 50.0 AND rainfall < 1000.0)
), i AS (
    SELECT country, year, year - row_number() OVER (PARTITION BY country ORDER BY year) AS island FROM r
), s AS (
    SELECT country, count(*) AS len, min(year) AS s, max(year) AS e FROM i GROUP BY country, island
), b AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY len DESC, s ASC) AS rk,
           sum(len) OVER (PARTITION BY country) AS n_risk_years FROM s
)
SELECT country, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end,
       CAST(n_risk_years AS BIGINT) AS n_risk_years FROM b WHERE rk = 1
