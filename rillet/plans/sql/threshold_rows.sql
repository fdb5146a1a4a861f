SELECT * FROM water_usage WHERE (groundwater_depletion > 3.0 AND agri_use > 50.0 AND rainfall < 1000.0)
