SELECT CAST(count(*) AS BIGINT) AS n_rows, 9 AS n_columns,
       ['country', 'year', 'total_consumption', 'per_capita', 'agri_use', 'industrial_use', 'household_use', 'rainfall', 'groundwater_depletion'] AS column_names
FROM water_usage
