WITH r AS (
    SELECT DISTINCT country, year FROM water_usage WHERE country IS NOT NULL AND year IS NOT NULL AND (groundwater_depletion > 3.0 AND agri_use > 50.0 AND rainfall < 1000.0)
)
SELECT country, min(year) AS first_risk_year, max(year) AS last_risk_year FROM r GROUP BY country
