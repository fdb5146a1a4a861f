WITH k AS (
    SELECT country, year, avg(total_consumption) AS v FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
), g AS (
    SELECT country, unnest(range(min(year), max(year) + 1)) AS year FROM k GROUP BY country
), f AS (
    SELECT g.country, CAST(g.year AS INTEGER) AS year, k.v,
           (SELECT max(k2.year) FROM k k2 WHERE k2.country = g.country AND k2.year <= g.year AND k2.v IS NOT NULL) AS a,
           (SELECT min(k2.year) FROM k k2 WHERE k2.country = g.country AND k2.year >= g.year AND k2.v IS NOT NULL) AS b
    FROM g LEFT JOIN k ON k.country = g.country AND k.year = g.year
), j AS (
    SELECT f.*, ka.v AS va, kb.v AS vb FROM f
    LEFT JOIN k ka ON ka.country = f.country AND ka.year = f.a
    LEFT JOIN k kb ON kb.country = f.country AND kb.year = f.b
)
SELECT country, year,
       CASE WHEN v IS NOT NULL THEN v WHEN a IS NOT NULL AND b IS NOT NULL THEN va + (vb - va) * (year - a) / (b - a) END AS filled,
       CASE WHEN v IS NOT NULL THEN 'reported' WHEN a IS NOT NULL AND b IS NOT NULL THEN 'interpolated' ELSE 'none' END AS source
FROM j
