SELECT * FROM water_usage ORDER BY country NULLS FIRST, year NULLS FIRST
