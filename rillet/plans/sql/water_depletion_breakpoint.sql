WITH v AS (SELECT lower(trim(country)) AS country_key, year, avg(DISTINCT groundwater_depletion) AS x
           FROM water_usage WHERE country IS NOT NULL AND year IS NOT NULL AND NOT isnan(groundwater_depletion)
             AND groundwater_depletion >= 0 GROUP BY 1, 2),
     cuts AS (SELECT a.country_key, a.year AS break_year, list(b.x) FILTER (b.year < a.year) AS old, list(b.x) FILTER (b.year >= a.year) AS new,
                     var_pop(b.x) * count(*) AS total, min(b.x) < max(b.x) AS varies
              FROM v a JOIN v b USING (country_key) GROUP BY 1, 2),
     errors AS (SELECT *, (list_var_pop(old) * len(old) + list_var_pop(new) * len(new)) / total AS e
                FROM cuts WHERE varies AND len(old) >= 5 AND len(new) >= 5)
SELECT country_key, break_year, list_avg(old) AS level_before, list_avg(new) AS level_after, 1 - e AS explained
FROM errors QUALIFY row_number() OVER (PARTITION BY country_key ORDER BY round(e, 10), break_year) = 1
