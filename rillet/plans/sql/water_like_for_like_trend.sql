WITH RECURSIVE c AS (SELECT lower(trim(country)) AS k, year, max(total_consumption) AS x FROM water_usage
           WHERE country IS NOT NULL AND year IS NOT NULL AND NOT isnan(total_consumption) AND total_consumption >= 0 GROUP BY 1, 2),
     t AS (SELECT year, sum(x) AS x FROM c GROUP BY 1),
     g AS (SELECT n.year, count(p.k) AS n_matched, sum(n.x) FILTER (p.k IS NOT NULL) / nullif(sum(p.x), 0) - 1 AS growth
           FROM c n LEFT JOIN c p ON n.k = p.k AND n.year = p.year + 1 GROUP BY 1),
     i AS (SELECT year, 100.0::DOUBLE AS chained_index FROM t WHERE year = 2000
           UNION ALL SELECT g.year, i.chained_index * (1 + g.growth) FROM i JOIN g ON g.year = i.year + 1 WHERE g.growth IS NOT NULL)
SELECT g.year, n_matched, growth, t.x / nullif(p.x, 0) - 1 AS plain_growth, chained_index
FROM g JOIN t USING (year) LEFT JOIN t p ON p.year = g.year - 1 LEFT JOIN i ON i.year = g.year
