SELECT country, year, agri_use, industrial_use, household_use,
       agri_use + industrial_use + household_use AS share_sum
FROM water_usage
WHERE agri_use IS NOT NULL AND industrial_use IS NOT NULL AND household_use IS NOT NULL
  AND NOT (CAST(agri_use AS VARCHAR) = 'nan') AND NOT (CAST(industrial_use AS VARCHAR) = 'nan') AND NOT (CAST(household_use AS VARCHAR) = 'nan')
  AND abs(agri_use + industrial_use + household_use - 100) > 1.0
