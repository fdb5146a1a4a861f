WITH y AS (
    SELECT country, list(DISTINCT year) FILTER (WHERE year IS NOT NULL) AS ys FROM water_usage WHERE country IS NOT NULL GROUP BY country
)
SELECT country,
       CAST(len(list_filter(coalesce(ys, []), lambda x: x BETWEEN 2000 AND 2024)) AS INTEGER) AS n_years_covered,
       list_filter(range(2000, 2025), lambda x: NOT list_contains(coalesce(ys, []), x))::INTEGER[] AS missing_years,
       list_sort(list_filter(coalesce(ys, []), lambda x: x < 2000 OR x > 2024))::INTEGER[] AS outside_years
FROM y
