SELECT year, CAST(250 * floor(rainfall / 250) AS DOUBLE) AS band_start, CAST(count(*) AS BIGINT) AS n_rows
FROM water_usage WHERE year IS NOT NULL AND rainfall IS NOT NULL AND NOT (CAST(rainfall AS VARCHAR) = 'nan') AND rainfall >= 0 GROUP BY 1, 2
