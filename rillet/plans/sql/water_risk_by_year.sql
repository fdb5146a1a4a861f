SELECT year, CAST(count(*) AS BIGINT) AS n_records FROM water_usage WHERE (groundwater_depletion > 3.0 AND agri_use > 50.0 AND rainfall < 1000.0)
GROUP BY year ORDER BY year ASC NULLS FIRST
