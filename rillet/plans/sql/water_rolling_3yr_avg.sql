WITH c AS (
    SELECT country, year, sum(per_capita) AS s, count(*) AS n FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL AND per_capita IS NOT NULL GROUP BY 1, 2
)
SELECT a.country, a.year, sum(b.s) / sum(b.n) AS avg_3y, CAST(sum(b.n) AS BIGINT) AS n_values
FROM c a JOIN c b ON a.country = b.country AND b.year BETWEEN a.year - 2 AND a.year GROUP BY 1, 2
